-- The same result in DuckDB SQL, as an independent check.
-- Every fact row with its customer, account, merchant, location and calendar attributes.
SELECT f.*, c.full_name, c.country AS customer_country, c.kyc_status, c.customer_segment,
       a.account_type, a.account_status, m.merchant_name, m.merchant_category, m.is_shell_merchant,
       m.country AS merchant_country, l.country AS location_country, l.is_high_risk_country,
       d.day_of_week, d.month_name, d.year_number, d.is_weekend
FROM fact_transactions f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_account a ON f.account_key = a.account_key
LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key
LEFT JOIN dim_location l ON f.location_key = l.location_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
