-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Every transaction with its customer's previous one and the gap in wall-clock minutes.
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
)
SELECT transaction_key, customer_key, transaction_datetime, amount_usd, prev_transaction_key,
       prev_transaction_datetime, prev_amount_usd, gap_minutes
FROM gapped
