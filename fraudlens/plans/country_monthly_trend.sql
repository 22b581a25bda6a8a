-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Monthly volume per transaction country, months of different years merged.
WITH g AS (
    SELECT l.country, d.month_number, d.month_name, count(*) AS n, sum(f.amount_usd) AS vol,
           count(f.amount_usd) AS k
    FROM fact_transactions f
    LEFT JOIN dim_location l ON f.location_key = l.location_key
    LEFT JOIN dim_date d ON f.date_key = d.date_key
    GROUP BY l.country, d.month_number, d.month_name
), w AS (
    SELECT *, lag(vol) OVER (PARTITION BY country ORDER BY month_number ASC NULLS LAST) AS prev FROM g
)
SELECT country, month_number, month_name, n AS total_transactions, CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_volume,
       vol AS total_volume, prev AS prevs_month_volume, vol - prev AS mom_volume_change,
       CAST(CASE WHEN (CAST((prev) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((vol - prev) * 100 AS HUGEINT)) * sign(CAST((prev) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((vol - prev) * 100 AS HUGEINT)) + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS mom_volume_pt_change
FROM w
