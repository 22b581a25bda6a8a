-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Daily volume against the mean of this and up to six earlier days present.
WITH g AS (
    SELECT f.transaction_date, d.day_of_week, d.is_weekend, count(*) AS n, sum(f.amount_usd) AS vol
    FROM fact_transactions f LEFT JOIN dim_date d ON f.date_key = d.date_key
    GROUP BY f.transaction_date, d.day_of_week, d.is_weekend
), w AS (
    SELECT *, sum(vol) OVER win AS rs, count(vol) OVER win AS rc FROM g
    WINDOW win AS (ORDER BY transaction_date ASC NULLS LAST, day_of_week ASC NULLS LAST, is_weekend ASC NULLS LAST
                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), r AS (
    SELECT *, CAST(CASE WHEN (CAST(rc AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((rs) * 100 AS HUGEINT)) * sign(CAST(rc AS HUGEINT)) * ((2 * abs(CAST((rs) * 100 AS HUGEINT)) + abs(CAST(rc AS HUGEINT))) // (2 * abs(CAST(rc AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS rolling_7days_avg,
           CAST(CASE WHEN (CAST((rs) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(100 * CAST((vol) * 100 AS HUGEINT) * CAST(rc AS HUGEINT)) * sign(CAST((rs) * 100 AS HUGEINT)) * ((2 * abs(100 * CAST((vol) * 100 AS HUGEINT) * CAST(rc AS HUGEINT)) + abs(CAST((rs) * 100 AS HUGEINT))) // (2 * abs(CAST((rs) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS spike_ratio
    FROM w
)
SELECT transaction_date, day_of_week, is_weekend, n AS total_transactions, vol AS daily_volume,
       rolling_7days_avg, spike_ratio,
       CASE WHEN spike_ratio >= 2 THEN 'Spike Detected' WHEN spike_ratio >= 1.5 THEN 'Elevated' ELSE 'Normal' END
           AS spike_flag
FROM r
