-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Portfolio fraud exposure in one row.
WITH g AS (
    SELECT count(*) AS n, sum(is_flagged) AS fl, sum(amount_usd) AS vol,
           sum(CASE WHEN is_flagged = 1 THEN amount_usd END) AS fv,
           count(CASE WHEN is_flagged = 1 THEN amount_usd END) AS fk
    FROM fact_transactions
)
SELECT n AS total_transaction, fl AS flagged_txns, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_pct, vol AS total_volume,
       fv AS flagged_volume, CAST(CASE WHEN (CAST((vol) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((fv) * 100 AS HUGEINT)) * sign(CAST((vol) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((fv) * 100 AS HUGEINT)) + abs(CAST((vol) * 100 AS HUGEINT))) // (2 * abs(CAST((vol) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_volume_pct, CAST(CASE WHEN (CAST(fk AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((fv) * 100 AS HUGEINT)) * sign(CAST(fk AS HUGEINT)) * ((2 * abs(CAST((fv) * 100 AS HUGEINT)) + abs(CAST(fk AS HUGEINT))) // (2 * abs(CAST(fk AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_amount_avg
FROM g
