-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Flow through shell merchants by merchant name, countries, high-risk flag and channel.
WITH g AS (
    SELECT m.merchant_name, m.merchant_category, m.country AS merchant_country, l.country AS transaction_country,
           l.is_high_risk_country AS hr, f.channel, count(*) AS n, count(DISTINCT f.customer_key) AS uc,
           sum(f.amount_usd) AS vol, count(f.amount_usd) AS k
    FROM fact_transactions f
    LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key
    LEFT JOIN dim_location l ON f.location_key = l.location_key
    WHERE m.is_shell_merchant = 1
    GROUP BY m.merchant_name, m.merchant_category, m.country, l.country, l.is_high_risk_country, f.channel
)
SELECT merchant_name, merchant_category, merchant_country, transaction_country,
       CASE WHEN hr = 1 THEN 'Yes' ELSE 'No' END AS is_high_risk_country, channel, n AS total_transactions,
       uc AS unique_customer, vol AS total_volume, CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_volume
FROM g
