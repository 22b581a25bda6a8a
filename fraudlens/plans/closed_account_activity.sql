-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Accounts marked closed that still carry transactions.
SELECT a.account_key, a.account_id, a.customer_key AS owner_customer_key, count(*) AS transactions,
       sum(f.is_flagged) AS flagged_transactions, sum(f.amount_usd) AS total_volume,
       coalesce(sum(CASE WHEN f.is_flagged = 1 THEN f.amount_usd END), 0) AS flagged_volume,
       min(f.transaction_date) AS first_date, max(f.transaction_date) AS last_date,
       count(*) FILTER (WHERE f.customer_key IS NOT NULL AND f.customer_key <> a.customer_key) AS other_customer_rows
FROM fact_transactions f JOIN dim_account a ON f.account_key = a.account_key
WHERE a.account_status = 'Closed'
GROUP BY a.account_key, a.account_id, a.customer_key
