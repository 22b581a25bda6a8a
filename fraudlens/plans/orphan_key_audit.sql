-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- NULL, orphan and matched rows for each dimension key of the fact.
SELECT 'customer_key' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE f.customer_key IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.customer_key IS NOT NULL AND d.customer_key IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN f.customer_key IS NOT NULL AND d.customer_key IS NULL THEN f.customer_key END) AS orphan_keys,
       count(*) FILTER (WHERE d.customer_key IS NOT NULL) AS matched_rows
FROM fact_transactions f LEFT JOIN (SELECT DISTINCT customer_key FROM dim_customer) d ON f.customer_key = d.customer_key
UNION ALL
SELECT 'account_key' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE f.account_key IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.account_key IS NOT NULL AND d.account_key IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN f.account_key IS NOT NULL AND d.account_key IS NULL THEN f.account_key END) AS orphan_keys,
       count(*) FILTER (WHERE d.account_key IS NOT NULL) AS matched_rows
FROM fact_transactions f LEFT JOIN (SELECT DISTINCT account_key FROM dim_account) d ON f.account_key = d.account_key
UNION ALL
SELECT 'merchant_key' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE f.merchant_key IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.merchant_key IS NOT NULL AND d.merchant_key IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN f.merchant_key IS NOT NULL AND d.merchant_key IS NULL THEN f.merchant_key END) AS orphan_keys,
       count(*) FILTER (WHERE d.merchant_key IS NOT NULL) AS matched_rows
FROM fact_transactions f LEFT JOIN (SELECT DISTINCT merchant_key FROM dim_merchant) d ON f.merchant_key = d.merchant_key
UNION ALL
SELECT 'location_key' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE f.location_key IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.location_key IS NOT NULL AND d.location_key IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN f.location_key IS NOT NULL AND d.location_key IS NULL THEN f.location_key END) AS orphan_keys,
       count(*) FILTER (WHERE d.location_key IS NOT NULL) AS matched_rows
FROM fact_transactions f LEFT JOIN (SELECT DISTINCT location_key FROM dim_location) d ON f.location_key = d.location_key
UNION ALL
SELECT 'date_key' AS key_column, count(*) AS total_rows,
       count(*) FILTER (WHERE f.date_key IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.date_key IS NOT NULL AND d.date_key IS NULL) AS orphan_rows,
       count(DISTINCT CASE WHEN f.date_key IS NOT NULL AND d.date_key IS NULL THEN f.date_key END) AS orphan_keys,
       count(*) FILTER (WHERE d.date_key IS NOT NULL) AS matched_rows
FROM fact_transactions f LEFT JOIN (SELECT DISTINCT date_key FROM dim_date) d ON f.date_key = d.date_key
