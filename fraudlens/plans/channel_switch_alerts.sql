-- The same result in DuckDB SQL, as an independent check.
-- Total-variation distance between each customer's early and late channel shares.
WITH b AS (
    SELECT customer_key, channel,
           CASE WHEN transaction_date < DATE '2024-05-01' THEN 1 ELSE 0 END AS early
    FROM fact_transactions WHERE customer_key IS NOT NULL
), totals AS (
    SELECT customer_key, CAST(sum(early) AS HUGEINT) AS e_total, CAST(sum(1 - early) AS HUGEINT) AS l_total
    FROM b GROUP BY customer_key
), mix AS (
    SELECT customer_key, channel, CAST(sum(early) AS HUGEINT) AS e, CAST(sum(1 - early) AS HUGEINT) AS l
    FROM b GROUP BY customer_key, channel
), g AS (
    SELECT t.customer_key, t.e_total, t.l_total,
           sum(abs(m.e * t.l_total - m.l * t.e_total)) AS gap,
           count(*) FILTER (WHERE m.e = 0 AND m.l > 0) AS new_channels
    FROM totals t JOIN mix m ON t.customer_key = m.customer_key
    WHERE t.e_total >= 3 AND t.l_total >= 3
    GROUP BY t.customer_key, t.e_total, t.l_total
)
SELECT customer_key, e_total AS early_total_txn, l_total AS late_total_txn,
       CAST(((2 * 100 * 100 * gap + 2 * e_total * l_total) // (2 * 2 * e_total * l_total)) AS DECIMAL(38,0)) * 0.01
           AS channel_shift_pct,
       new_channels AS late_new_channels
FROM g
