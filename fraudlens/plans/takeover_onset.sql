-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Customers whose first foreign high-risk transaction falls on each day, with the running total.
WITH r AS (
    SELECT f.*, c.full_name, c.country AS registered_country, l.country AS transaction_country,
           l.is_high_risk_country
    FROM fact_transactions f
    LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
    LEFT JOIN dim_location l ON f.location_key = l.location_key
    WHERE l.is_high_risk_country = 1 AND l.country <> c.country
), onset AS (
    SELECT customer_key, min(transaction_date) AS onset_date FROM r
    WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL GROUP BY customer_key
), g AS (
    SELECT o.onset_date, count(DISTINCT o.customer_key) AS new_customers,
           count(r.customer_key) FILTER (WHERE r.is_flagged = 1) AS flagged_rows
    FROM onset o LEFT JOIN r ON r.customer_key = o.customer_key AND r.transaction_date = o.onset_date
    GROUP BY o.onset_date
)
SELECT onset_date, new_customers,
       sum(new_customers) OVER (ORDER BY onset_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cumulative_customers,
       flagged_rows
FROM g
