-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Activity per time-of-day band of the stored hour.
WITH g AS (
    SELECT CASE WHEN transaction_hour BETWEEN 1 AND 4 THEN 'Off_Hours [1AM-4AM]' WHEN transaction_hour BETWEEN 8 AND 18 THEN 'Business_Hours [8AM-6PM]' ELSE 'Other Hours' END AS time_window, count(*) AS n, count(DISTINCT customer_key) AS dc,
           sum(amount_usd) AS vol, count(amount_usd) AS k
    FROM fact_transactions GROUP BY 1
), t AS (SELECT sum(n) AS tn FROM g)
SELECT time_window, n AS total_transactions, dc AS distinct_customers, vol AS total_volume,
       CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_volume, CAST(CASE WHEN (CAST(tn AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(n AS HUGEINT)) * sign(CAST(tn AS HUGEINT)) * ((2 * abs(10000 * CAST(n AS HUGEINT)) + abs(CAST(tn AS HUGEINT))) // (2 * abs(CAST(tn AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS transactions_pct
FROM g, t
