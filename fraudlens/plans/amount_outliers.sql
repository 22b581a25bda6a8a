-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Transactions more than three (rounded) standard deviations above the (rounded) mean, top 100.
WITH s AS (
    SELECT CAST(CASE WHEN (CAST(count(amount_usd) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((sum(amount_usd)) * 100 AS HUGEINT)) * sign(CAST(count(amount_usd) AS HUGEINT)) * ((2 * abs(CAST((sum(amount_usd)) * 100 AS HUGEINT)) + abs(CAST(count(amount_usd) AS HUGEINT))) // (2 * abs(CAST(count(amount_usd) AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_amount,
           CAST(round(stddev_samp(amount_usd), 2) AS DECIMAL(22,2)) AS sd
    FROM fact_transactions
), z AS (
    SELECT f.*, s.avg_amount, s.sd AS std_dev_amount,
           CAST(CASE WHEN (CAST((s.sd) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(100 * CAST((f.amount_usd - s.avg_amount) * 100 AS HUGEINT)) * sign(CAST((s.sd) * 100 AS HUGEINT)) * ((2 * abs(100 * CAST((f.amount_usd - s.avg_amount) * 100 AS HUGEINT)) + abs(CAST((s.sd) * 100 AS HUGEINT))) // (2 * abs(CAST((s.sd) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS z_score
    FROM fact_transactions f, s
), t AS (
    SELECT * FROM z WHERE z_score > 3 ORDER BY z_score DESC, transaction_key ASC, amount_usd ASC LIMIT 100
)
SELECT t.transaction_id, t.customer_key, c.full_name, t.transaction_datetime, t.transaction_type, t.channel,
       t.amount_usd, t.avg_amount, t.std_dev_amount, t.z_score, m.merchant_name, m.merchant_category,
       m.is_shell_merchant, l.country, l.is_high_risk_country
FROM t
LEFT JOIN dim_customer c ON t.customer_key = c.customer_key
LEFT JOIN dim_merchant m ON t.merchant_key = m.merchant_key
LEFT JOIN dim_location l ON t.location_key = l.location_key
