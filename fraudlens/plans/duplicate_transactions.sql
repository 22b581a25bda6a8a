-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Transaction ids held by more than one row, with copies and distinct versions.
WITH v AS (
    SELECT DISTINCT transaction_key, transaction_id, customer_key, account_key, merchant_key, location_key, date_key, transaction_datetime, transaction_date, transaction_hour, transaction_type, channel, amount_usd, currency, is_flagged, fraud_type, is_off_hours, status FROM fact_transactions WHERE transaction_id IS NOT NULL
), c AS (
    SELECT transaction_id, count(*) AS copies, min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM fact_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
)
SELECT c.transaction_id, c.copies, (SELECT count(*) FROM v WHERE v.transaction_id = c.transaction_id) AS distinct_versions,
       c.first_date, c.last_date
FROM c
