-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Activity and flag rate per stored hour.
WITH g AS (
    SELECT transaction_hour, count(*) AS n, count(DISTINCT customer_key) AS cu, sum(is_flagged) AS fl,
           sum(amount_usd) AS vol, count(amount_usd) AS k, sum(is_off_hours) AS off
    FROM fact_transactions GROUP BY transaction_hour
)
SELECT transaction_hour, n AS transactions, cu AS customers, fl AS flagged, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_pct,
       vol AS total_volume, CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_amount, off AS off_hours_flags
FROM g
