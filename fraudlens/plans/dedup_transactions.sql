-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Each distinct fact row once.
SELECT DISTINCT transaction_key, transaction_id, customer_key, account_key, merchant_key, location_key, date_key, transaction_datetime, transaction_date, transaction_hour, transaction_type, channel, amount_usd, currency, is_flagged, fraud_type, is_off_hours, status FROM fact_transactions
