-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Flagged count, rate and value per channel.
WITH g AS (
    SELECT channel, count(DISTINCT customer_key) AS uc, count(*) AS n, sum(is_flagged) AS fl,
           sum(amount_usd) AS vol, coalesce(sum(CASE WHEN is_flagged = 1 THEN amount_usd END), 0) AS fv,
           count(amount_usd) AS k, sum(is_off_hours) AS off
    FROM fact_transactions GROUP BY channel
)
SELECT channel, uc AS unique_customer, n AS total_transactions, fl AS total_flagged, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_pct,
       vol AS total_volume, fv AS flagged_volume, CAST(CASE WHEN (CAST((vol) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((fv) * 100 AS HUGEINT)) * sign(CAST((vol) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((fv) * 100 AS HUGEINT)) + abs(CAST((vol) * 100 AS HUGEINT))) // (2 * abs(CAST((vol) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS flagged_volume_pct,
       CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_volume, off AS off_hour_count
FROM g
