-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Flagged activity per account type and status.
WITH g AS (
    SELECT a.account_type, a.account_status, count(DISTINCT a.account_key) AS ac, count(*) AS n,
           sum(f.is_flagged) AS fl, sum(f.amount_usd) AS vol,
           coalesce(sum(CASE WHEN f.is_flagged = 1 THEN f.amount_usd END), 0) AS fv
    FROM fact_transactions f LEFT JOIN dim_account a ON f.account_key = a.account_key
    GROUP BY a.account_type, a.account_status
)
SELECT account_type, account_status, ac AS accounts, n AS transactions, fl AS flagged, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_pct,
       vol AS total_volume, fv AS flagged_volume
FROM g
