-- The same result in DuckDB SQL, as an independent check: every pair of rows within the hour.
-- A gap counts up to 60.00 minutes when rounded, so up to 3,600,299,999 microseconds.
WITH t AS (
    SELECT row_number() OVER () AS id, f.transaction_key, f.customer_key, f.transaction_datetime AS at, l.country
    FROM fact_transactions f JOIN dim_location l ON f.location_key = l.location_key
    WHERE f.customer_key IS NOT NULL AND f.transaction_datetime IS NOT NULL
)
SELECT a.transaction_key, a.customer_key, a.at AS transaction_datetime, a.country, count(DISTINCT b.country) AS other_countries
FROM t a JOIN t b ON a.customer_key = b.customer_key AND b.country <> a.country
    AND b.at <= a.at AND b.at >= a.at - INTERVAL 3600299999 MICROSECONDS
GROUP BY a.id, a.transaction_key, a.customer_key, a.at, a.country
