-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Per customer, distinct foreign high-risk countries with counts, value and dates.
WITH r AS (
    SELECT f.*, c.full_name, c.country AS registered_country, l.country AS transaction_country,
           l.is_high_risk_country
    FROM fact_transactions f
    LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
    LEFT JOIN dim_location l ON f.location_key = l.location_key
    WHERE l.is_high_risk_country = 1 AND l.country <> c.country
)
SELECT customer_key, full_name, count(DISTINCT transaction_country) AS high_risk_countries,
       count(*) AS foreign_transactions, sum(amount_usd) AS foreign_volume,
       count(*) FILTER (WHERE is_flagged = 1) AS flagged_rows, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM r GROUP BY customer_key, full_name
