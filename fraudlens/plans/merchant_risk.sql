-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Merchant profile and flagged-count rank with whole-number quotient rates.
WITH g AS (
    SELECT m.merchant_key AS mk, m.merchant_name, m.merchant_category, m.is_shell_merchant AS shell,
           m.risk_rating, m.country, count(*) AS n, count(DISTINCT f.customer_key) AS uc,
           sum(f.is_flagged) AS fc, sum(f.amount_usd) AS vol, count(f.amount_usd) AS k, sum(f.is_off_hours) AS off
    FROM fact_transactions f LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key
    GROUP BY m.merchant_key, m.merchant_name, m.merchant_category, m.is_shell_merchant, m.risk_rating, m.country
)
SELECT mk AS merchant_key, merchant_name, merchant_category,
       CASE WHEN shell = 1 THEN 'Yes' ELSE 'No' END AS is_shell_merchant, risk_rating, country,
       n AS total_transactions, uc AS unique_customer, fc AS flagged_count, vol AS total_volume,
       CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_volume, CAST((fc // n) * 100 AS DECIMAL(22,2)) AS flagged_rate_pct,
       rank() OVER (ORDER BY fc DESC NULLS FIRST) AS risk_rank, off AS off_hour_count, CAST((off * 100) // n AS DECIMAL(22,2)) AS off_hours_pct
FROM g
