-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Per customer and period: count, mean and spread of spend, time-band shares, distinct countries.
WITH b AS (
    SELECT f.customer_key, f.amount_usd, f.transaction_hour, l.country,
           CASE WHEN f.transaction_date < DATE '2024-05-01' THEN 'early' ELSE 'late' END AS period
    FROM fact_transactions f LEFT JOIN dim_location l ON f.location_key = l.location_key
), g AS (
    SELECT customer_key, period, count(*) AS n, sum(amount_usd) AS s, count(amount_usd) AS k,
           stddev_samp(amount_usd) AS sd,
           count(*) FILTER (WHERE transaction_hour BETWEEN 1 AND 4) AS off,
           count(*) FILTER (WHERE transaction_hour BETWEEN 8 AND 18) AS bus,
           count(*) FILTER (WHERE transaction_hour IS NULL OR NOT (transaction_hour BETWEEN 1 AND 4
                                  OR transaction_hour BETWEEN 8 AND 18)) AS oth,
           count(DISTINCT country) AS cc
    FROM b GROUP BY customer_key, period
)
SELECT customer_key, period, n AS total_txn, CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((s) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((s) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_spend,
       CAST(round(sd, 2) AS DECIMAL(22,2)) AS stddev_spend, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(off AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(off AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS off_hours_pct,
       CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(bus AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(bus AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS business_hours_pct, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(oth AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(oth AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS other_hours_pct, cc AS country_count
FROM g
