-- The same result in DuckDB SQL, as an independent check.
-- When the freeze rule would have frozen each account, and what came after.
WITH f AS (
    SELECT account_key, transaction_datetime AS moment, coalesce(is_flagged = 1, false) AS hit, coalesce(amount_usd, 0) AS amount
    FROM fact_transactions WHERE account_key IS NOT NULL AND transaction_datetime IS NOT NULL
), running AS (
    SELECT account_key, moment, count(*) OVER w AS n, count(*) FILTER (hit) OVER w AS hits, sum(amount) FILTER (hit) OVER w AS volume
    FROM f WINDOW w AS (PARTITION BY account_key ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), frozen AS (
    SELECT account_key, min(moment) AS frozen_at FROM running WHERE 10 * hits >= 7 * n AND volume >= 50000 GROUP BY account_key
)
SELECT account_key, frozen_at,
       count(*) FILTER (hit AND moment <= frozen_at) AS flagged_before, coalesce(sum(amount) FILTER (hit AND moment <= frozen_at), 0) AS flagged_volume_before,
       count(*) FILTER (hit AND moment > frozen_at) AS flagged_stopped, coalesce(sum(amount) FILTER (hit AND moment > frozen_at), 0) AS flagged_volume_stopped,
       count(*) FILTER (NOT hit AND moment > frozen_at) AS other_stopped, coalesce(sum(amount) FILTER (NOT hit AND moment > frozen_at), 0) AS other_volume_stopped
FROM f JOIN frozen USING (account_key) GROUP BY account_key, frozen_at
