-- The same result in DuckDB SQL, as an independent check, row by row. Quotients are rounded half up in whole hundredths.
WITH f AS (
    SELECT customer_key, merchant_key, transaction_datetime AS at, is_flagged FROM fact_transactions
    WHERE customer_key IS NOT NULL AND transaction_datetime IS NOT NULL
), clean AS (
    SELECT *, EXISTS (SELECT 1 FROM f x WHERE x.customer_key = f.customer_key AND x.is_flagged = 1) AS later FROM f
    WHERE NOT EXISTS (SELECT 1 FROM f x WHERE x.customer_key = f.customer_key AND x.is_flagged = 1 AND x.at <= f.at)
), everyone AS (
    SELECT count(DISTINCT customer_key) AS n, count(DISTINCT customer_key) FILTER (later) AS k FROM clean
), g AS (
    SELECT merchant_key, count(DISTINCT customer_key) AS n, count(DISTINCT customer_key) FILTER (later) AS k
    FROM clean WHERE merchant_key IS NOT NULL GROUP BY merchant_key
)
SELECT g.merchant_key, m.merchant_name, g.n AS exposed_customers, g.k AS later_flagged_customers,
       CAST(CASE WHEN g.n <> 0 THEN (2 * CAST(g.k * 10000 AS HUGEINT) + g.n) // (2 * CAST(g.n AS HUGEINT)) END AS DECIMAL(38,0)) * 0.01 AS later_flagged_pct,
       CAST(CASE WHEN (g.n * everyone.k) <> 0 THEN (2 * CAST(g.k * everyone.n * 100 AS HUGEINT) + (g.n * everyone.k)) // (2 * CAST((g.n * everyone.k) AS HUGEINT)) END AS DECIMAL(38,0)) * 0.01 AS lift
FROM g CROSS JOIN everyone LEFT JOIN dim_merchant m ON g.merchant_key = m.merchant_key
