-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Accounts used by customers other than their registered owner.
SELECT a.account_key, a.customer_key AS owner_customer_key, a.account_status, count(*) AS mismatched_rows,
       count(DISTINCT f.customer_key) AS other_customers, sum(f.amount_usd) AS mismatched_volume,
       sum(f.is_flagged) AS flagged_mismatched, min(f.transaction_date) AS first_date,
       max(f.transaction_date) AS last_date
FROM fact_transactions f JOIN dim_account a ON f.account_key = a.account_key
WHERE f.customer_key IS NOT NULL AND a.customer_key IS NOT NULL AND f.customer_key <> a.customer_key
GROUP BY a.account_key, a.customer_key, a.account_status
