-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Six formatted headline metrics.
WITH s AS (
    SELECT count(*) AS n, sum(is_flagged) AS fl, sum(CASE WHEN is_flagged = 1 THEN amount_usd END) AS fv
    FROM fact_transactions
)
SELECT 'TOTAL TRANSACTIONS REVIEWED' AS metric, CAST(n AS VARCHAR) AS value FROM s
UNION ALL
SELECT 'TOTAL FRAUD EXPOSURE (USD)', '$' || format('{:,}', CAST(round(fv, 0) AS HUGEINT)) FROM s
UNION ALL
SELECT 'FRAUD RATE (%)', CAST(CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS VARCHAR) || '%' FROM s
UNION ALL
SELECT * FROM (
    SELECT 'HIGHEST RISK CHANNEL', channel FROM fact_transactions WHERE is_flagged = 1
    GROUP BY channel ORDER BY count(*) DESC, channel ASC NULLS LAST LIMIT 1
)
UNION ALL
SELECT * FROM (
    SELECT 'HIGHEST RISK FRAUD TYPE', fraud_type FROM fact_transactions WHERE is_flagged = 1
    GROUP BY fraud_type ORDER BY sum(amount_usd) DESC NULLS FIRST, fraud_type ASC NULLS LAST LIMIT 1
)
UNION ALL
SELECT 'ACCOUNTS RECOMMENDED FOR FREEZE', CAST(count(*) AS VARCHAR) FROM (
    SELECT account_key FROM fact_transactions GROUP BY account_key
    HAVING sum(is_flagged) * 100 >= 70 * count(*)
       AND sum(CASE WHEN is_flagged = 1 THEN amount_usd ELSE 0 END) >= 50000
)
