-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Flag rate and share of all value per transaction country.
WITH g AS (
    SELECT l.country, l.is_high_risk_country AS hr, count(*) AS n, count(DISTINCT f.customer_key) AS uc,
           sum(f.is_flagged) AS fl, sum(f.amount_usd) AS vol
    FROM fact_transactions f LEFT JOIN dim_location l ON f.location_key = l.location_key
    GROUP BY l.country, l.is_high_risk_country
), t AS (SELECT sum(vol) AS tvol FROM g)
SELECT country, CASE WHEN hr = 1 THEN 'Yes' ELSE 'No' END AS is_high_risk_country, n AS total_transactions,
       uc AS unique_customer, fl AS flagged_count, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_pct, vol AS total_volume,
       CAST(CASE WHEN (CAST((tvol) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((vol) * 100 AS HUGEINT)) * sign(CAST((tvol) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((vol) * 100 AS HUGEINT)) + abs(CAST((tvol) * 100 AS HUGEINT))) // (2 * abs(CAST((tvol) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS total_volume_pct
FROM g, t
