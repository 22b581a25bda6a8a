-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Monthly volume and flagged count per channel.
WITH g AS (
    SELECT channel, date_trunc('month', transaction_date) AS month_start, count(*) AS transactions, sum(is_flagged) AS flagged, sum(amount_usd) AS total_volume
    FROM fact_transactions  GROUP BY channel, date_trunc('month', transaction_date)
), w AS (
    SELECT *, lag(total_volume) OVER (PARTITION BY channel ORDER BY month_start ASC NULLS LAST) AS prev_month_volume FROM g
)
SELECT channel, CAST(month_start AS DATE) AS month_start, transactions, flagged, total_volume, prev_month_volume,
       CAST(CASE WHEN (CAST((prev_month_volume) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((total_volume - prev_month_volume) * 100 AS HUGEINT)) * sign(CAST((prev_month_volume) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((total_volume - prev_month_volume) * 100 AS HUGEINT)) + abs(CAST((prev_month_volume) * 100 AS HUGEINT))) // (2 * abs(CAST((prev_month_volume) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS mom_change_pct
FROM w
