-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Monthly flagged exposure per fraud type.
WITH g AS (
    SELECT fraud_type, date_trunc('month', transaction_date) AS month_start, count(*) AS flagged_transactions, count(DISTINCT customer_key) AS customers_affected, sum(amount_usd) AS exposure
    FROM fact_transactions WHERE is_flagged = 1 GROUP BY fraud_type, date_trunc('month', transaction_date)
), w AS (
    SELECT *, lag(exposure) OVER (PARTITION BY fraud_type ORDER BY month_start ASC NULLS LAST) AS prev_exposure FROM g
)
SELECT fraud_type, CAST(month_start AS DATE) AS month_start, flagged_transactions, customers_affected, exposure, prev_exposure,
       CAST(CASE WHEN (CAST((prev_exposure) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((exposure - prev_exposure) * 100 AS HUGEINT)) * sign(CAST((prev_exposure) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((exposure - prev_exposure) * 100 AS HUGEINT)) + abs(CAST((prev_exposure) * 100 AS HUGEINT))) // (2 * abs(CAST((prev_exposure) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS mom_change_pct
FROM w
