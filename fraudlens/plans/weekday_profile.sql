-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Activity and flag rate per day of the week.
WITH g AS (
    SELECT d.day_of_week, d.is_weekend, count(DISTINCT f.transaction_date) AS days, count(*) AS n,
           sum(f.is_flagged) AS fl, sum(f.amount_usd) AS vol
    FROM fact_transactions f LEFT JOIN dim_date d ON f.date_key = d.date_key
    GROUP BY d.day_of_week, d.is_weekend
)
SELECT day_of_week, is_weekend, days, n AS transactions, fl AS flagged, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_pct,
       vol AS total_volume, CAST(CASE WHEN (CAST(days AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(days AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(days AS HUGEINT))) // (2 * abs(CAST(days AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_daily_volume
FROM g
