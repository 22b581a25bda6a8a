-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Flagged value per calendar month of date_key with the change from the previous month present.
WITH g AS (
    SELECT d.year_number, d.month_number, d.month_name, d.quarter_name, count(*) AS n,
           count(DISTINCT f.customer_key) AS ca, sum(f.amount_usd) AS vol
    FROM fact_transactions f LEFT JOIN dim_date d ON f.date_key = d.date_key
    WHERE f.is_flagged = 1
    GROUP BY d.year_number, d.month_number, d.month_name, d.quarter_name
), w AS (
    SELECT *, lag(vol) OVER (ORDER BY year_number ASC NULLS LAST, month_number ASC NULLS LAST) AS prev FROM g
)
SELECT month_name, quarter_name, n AS flagged_transactions, ca AS customers_affected, vol AS monthly_exposure,
       prev AS prevs_month_exposure, vol - prev AS mom_exposure_change, CAST(CASE WHEN (CAST((prev) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((vol - prev) * 100 AS HUGEINT)) * sign(CAST((prev) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((vol - prev) * 100 AS HUGEINT)) + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS mom_change_pct
FROM w
