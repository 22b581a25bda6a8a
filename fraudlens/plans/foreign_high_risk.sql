-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Customers with three or more transactions in a foreign high-risk country, per country.
WITH r AS (
    SELECT f.*, c.full_name, c.country AS registered_country, l.country AS transaction_country,
           l.is_high_risk_country
    FROM fact_transactions f
    LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
    LEFT JOIN dim_location l ON f.location_key = l.location_key
    WHERE l.is_high_risk_country = 1 AND l.country <> c.country
), g AS (
    SELECT customer_key, full_name, registered_country, transaction_country, is_high_risk_country,
           count(*) AS n, sum(amount_usd) AS vol, count(amount_usd) AS k,
           count(*) FILTER (WHERE transaction_hour BETWEEN 1 AND 4) AS off,
           min(transaction_date) AS first_d, max(transaction_date) AS last_d
    FROM r GROUP BY customer_key, full_name, registered_country, transaction_country, is_high_risk_country
    HAVING count(*) >= 3
)
SELECT customer_key, full_name, registered_country, transaction_country, is_high_risk_country,
       n AS foreign_transaction_count, vol AS foreign_volume_usd, CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_foreign_txn_value,
       off AS off_hours_txn_count, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(off AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(off AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS off_hours_pct, first_d AS first_foreign_txn,
       last_d AS last_foreign_txn
FROM g
