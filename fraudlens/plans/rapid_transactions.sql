-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Customers with at least five back-to-back pairs at most 60 minutes apart, top 50.
WITH gaps AS (
    SELECT transaction_key, customer_key, transaction_datetime, amount_usd,
           lag(transaction_key) OVER w AS prev_transaction_key,
           lag(transaction_datetime) OVER w AS prev_transaction_datetime,
           lag(amount_usd) OVER w AS prev_amount_usd
    FROM fact_transactions
    WINDOW w AS (PARTITION BY customer_key
                 ORDER BY transaction_datetime ASC NULLS LAST, transaction_key ASC NULLS FIRST, amount_usd ASC NULLS FIRST)
), gapped AS (
    SELECT *, CAST(CASE WHEN (600000) = 0 THEN NULL ELSE sign(CAST(epoch_us(transaction_datetime) - epoch_us(prev_transaction_datetime) AS HUGEINT)) * sign(600000) * ((2 * abs(CAST(epoch_us(transaction_datetime) - epoch_us(prev_transaction_datetime) AS HUGEINT)) + abs(600000)) // (2 * abs(600000))) END AS DECIMAL(38,0)) * 0.01 AS gap_minutes
    FROM gaps
), p AS (
    SELECT customer_key, count(*) AS n, min(gap_minutes) AS mn, sum(gap_minutes) AS sg, count(gap_minutes) AS kg,
           sum(amount_usd + prev_amount_usd) AS sa, count(amount_usd + prev_amount_usd) AS ka
    FROM gapped WHERE gap_minutes <= 60 GROUP BY customer_key HAVING count(*) >= 5
    ORDER BY n DESC, customer_key ASC NULLS LAST LIMIT 50
)
SELECT p.customer_key, c.full_name, c.country, c.kyc_status, p.n AS total_transactions,
       p.mn AS min_transaction_gap, CAST(CASE WHEN (CAST(p.kg AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((p.sg) * 100 AS HUGEINT)) * sign(CAST(p.kg AS HUGEINT)) * ((2 * abs(CAST((p.sg) * 100 AS HUGEINT)) + abs(CAST(p.kg AS HUGEINT))) // (2 * abs(CAST(p.kg AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_transaction_gap,
       CAST(CASE WHEN (CAST(p.ka AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((p.sa) * 100 AS HUGEINT)) * sign(CAST(p.ka AS HUGEINT)) * ((2 * abs(CAST((p.sa) * 100 AS HUGEINT)) + abs(CAST(p.ka AS HUGEINT))) // (2 * abs(CAST(p.ka AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_amount_usd
FROM p LEFT JOIN dim_customer c ON p.customer_key = c.customer_key
