-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Portfolio counts and amount statistics in one row.
WITH a AS (
    SELECT count(*) AS n, count(DISTINCT transaction_id) AS nd, count(DISTINCT customer_key) AS nc,
           count(DISTINCT account_key) AS na, sum(amount_usd) AS total, count(amount_usd) AS k,
           min(amount_usd) AS mn, max(amount_usd) AS mx, stddev_samp(amount_usd) AS sd
    FROM fact_transactions
)
SELECT n AS total_transaction, nd AS total_distinct_transaction, nc AS total_customer, na AS total_account,
       total AS total_amount,
       CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((total) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((total) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_transaction_amount,
       mn AS min_transaction_amount, mx AS max_transaction_amount,
       CAST(round(sd, 2) AS DECIMAL(22,2)) AS stv_dev_amount
FROM a
