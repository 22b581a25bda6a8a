-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Flag rate and flagged value per customer KYC status.
WITH g AS (
    SELECT c.kyc_status, count(DISTINCT f.customer_key) AS cu, count(*) AS n, sum(f.is_flagged) AS fl,
           sum(f.amount_usd) AS vol, coalesce(sum(CASE WHEN f.is_flagged = 1 THEN f.amount_usd END), 0) AS fv,
           sum(CASE WHEN f.is_flagged = 1 THEN f.amount_usd END) AS fvn,
           count(CASE WHEN f.is_flagged = 1 THEN f.amount_usd END) AS fk
    FROM fact_transactions f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
    GROUP BY c.kyc_status
)
SELECT kyc_status, cu AS customers, n AS transactions, fl AS flagged, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_pct,
       vol AS total_volume, fv AS flagged_volume, CAST(CASE WHEN (CAST(fk AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((fvn) * 100 AS HUGEINT)) * sign(CAST(fk AS HUGEINT)) * ((2 * abs(CAST((fvn) * 100 AS HUGEINT)) + abs(CAST(fk AS HUGEINT))) // (2 * abs(CAST(fk AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_flagged_amount
FROM g
