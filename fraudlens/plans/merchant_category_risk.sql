-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Flagged count, rate and value per merchant category.
WITH g AS (
    SELECT m.merchant_category, count(DISTINCT m.merchant_key) AS mc, count(*) AS n, sum(f.is_flagged) AS fl,
           sum(f.amount_usd) AS vol, coalesce(sum(CASE WHEN f.is_flagged = 1 THEN f.amount_usd END), 0) AS fv
    FROM fact_transactions f LEFT JOIN dim_merchant m ON f.merchant_key = m.merchant_key
    GROUP BY m.merchant_category
)
SELECT merchant_category, mc AS merchants, n AS transactions, fl AS flagged, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_pct,
       vol AS total_volume, fv AS flagged_volume, CAST(CASE WHEN (CAST((vol) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((fv) * 100 AS HUGEINT)) * sign(CAST((vol) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((fv) * 100 AS HUGEINT)) + abs(CAST((vol) * 100 AS HUGEINT))) // (2 * abs(CAST((vol) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_volume_pct
FROM g
