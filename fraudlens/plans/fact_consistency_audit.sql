-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Rows whose loaded calendar and hour columns disagree with each other or with the timestamp.
SELECT 'date_key_vs_date' AS check_name,
       count(*) FILTER (WHERE (date_key) IS NOT NULL AND (CAST(strftime(transaction_date, '%Y%m%d') AS BIGINT)) IS NOT NULL) AS checked_rows,
       count(*) FILTER (WHERE (date_key) IS NOT NULL AND (CAST(strftime(transaction_date, '%Y%m%d') AS BIGINT)) IS NOT NULL AND (date_key) <> (CAST(strftime(transaction_date, '%Y%m%d') AS BIGINT))) AS mismatched_rows,
       count(*) FILTER (WHERE (date_key) IS NULL OR (CAST(strftime(transaction_date, '%Y%m%d') AS BIGINT)) IS NULL) AS null_rows
FROM fact_transactions
UNION ALL
SELECT 'date_vs_timestamp' AS check_name,
       count(*) FILTER (WHERE (transaction_date) IS NOT NULL AND (CAST(transaction_datetime AS DATE)) IS NOT NULL) AS checked_rows,
       count(*) FILTER (WHERE (transaction_date) IS NOT NULL AND (CAST(transaction_datetime AS DATE)) IS NOT NULL AND (transaction_date) <> (CAST(transaction_datetime AS DATE))) AS mismatched_rows,
       count(*) FILTER (WHERE (transaction_date) IS NULL OR (CAST(transaction_datetime AS DATE)) IS NULL) AS null_rows
FROM fact_transactions
UNION ALL
SELECT 'hour_vs_timestamp' AS check_name,
       count(*) FILTER (WHERE (transaction_hour) IS NOT NULL AND (hour(transaction_datetime)) IS NOT NULL) AS checked_rows,
       count(*) FILTER (WHERE (transaction_hour) IS NOT NULL AND (hour(transaction_datetime)) IS NOT NULL AND (transaction_hour) <> (hour(transaction_datetime))) AS mismatched_rows,
       count(*) FILTER (WHERE (transaction_hour) IS NULL OR (hour(transaction_datetime)) IS NULL) AS null_rows
FROM fact_transactions
UNION ALL
SELECT 'off_hours_vs_band' AS check_name,
       count(*) FILTER (WHERE (is_off_hours) IS NOT NULL AND (CASE WHEN transaction_hour BETWEEN 1 AND 4 THEN 1 WHEN transaction_hour IS NOT NULL THEN 0 END) IS NOT NULL) AS checked_rows,
       count(*) FILTER (WHERE (is_off_hours) IS NOT NULL AND (CASE WHEN transaction_hour BETWEEN 1 AND 4 THEN 1 WHEN transaction_hour IS NOT NULL THEN 0 END) IS NOT NULL AND (is_off_hours) <> (CASE WHEN transaction_hour BETWEEN 1 AND 4 THEN 1 WHEN transaction_hour IS NOT NULL THEN 0 END)) AS mismatched_rows,
       count(*) FILTER (WHERE (is_off_hours) IS NULL OR (CASE WHEN transaction_hour BETWEEN 1 AND 4 THEN 1 WHEN transaction_hour IS NOT NULL THEN 0 END) IS NULL) AS null_rows
FROM fact_transactions
