-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Days whose volume is at least twice the customer's trailing seven-row mean.
WITH g AS (
    SELECT customer_key, transaction_date, count(*) AS transactions, sum(amount_usd) AS daily_volume
    FROM fact_transactions WHERE customer_key IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY customer_key, transaction_date
), w AS (
    SELECT *, sum(daily_volume) OVER win AS rs, count(daily_volume) OVER win AS rc FROM g
    WINDOW win AS (PARTITION BY customer_key ORDER BY transaction_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), r AS (
    SELECT *, CAST(CASE WHEN (CAST(rc AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((rs) * 100 AS HUGEINT)) * sign(CAST(rc AS HUGEINT)) * ((2 * abs(CAST((rs) * 100 AS HUGEINT)) + abs(CAST(rc AS HUGEINT))) // (2 * abs(CAST(rc AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS rolling_avg, CAST(CASE WHEN (CAST((rs) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(100 * CAST((daily_volume) * 100 AS HUGEINT) * CAST(rc AS HUGEINT)) * sign(CAST((rs) * 100 AS HUGEINT)) * ((2 * abs(100 * CAST((daily_volume) * 100 AS HUGEINT) * CAST(rc AS HUGEINT)) + abs(CAST((rs) * 100 AS HUGEINT))) // (2 * abs(CAST((rs) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS spike_ratio
    FROM w
)
SELECT customer_key, transaction_date, transactions, daily_volume, rolling_avg, spike_ratio
FROM r WHERE spike_ratio >= 2
