-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Exposure per fraud type over flagged rows.
WITH g AS (
    SELECT fraud_type, count(*) AS n, count(DISTINCT customer_key) AS ca, sum(amount_usd) AS vol,
           count(amount_usd) AS k
    FROM fact_transactions WHERE is_flagged = 1 GROUP BY fraud_type
), t AS (SELECT sum(vol) AS tvol FROM g)
SELECT fraud_type, n AS flagged_transactions, ca AS customers_affected, vol AS total_volume_flagged,
       CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_volume_flagged, CAST(CASE WHEN (CAST((tvol) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((vol) * 100 AS HUGEINT)) * sign(CAST((tvol) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((vol) * 100 AS HUGEINT)) + abs(CAST((tvol) * 100 AS HUGEINT))) // (2 * abs(CAST((tvol) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS pct_of_volume_flagged
FROM g, t
