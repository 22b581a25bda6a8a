-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Recommended action per customer-account pair with at least ten flagged rows.
WITH pairs AS (
    SELECT customer_key, account_key, count(*) AS n, sum(is_flagged) AS fl,
           sum(CASE WHEN is_flagged = 1 THEN amount_usd END) AS fa, max(transaction_date) AS last_d
    FROM fact_transactions GROUP BY customer_key, account_key HAVING sum(is_flagged) >= 10
), rated AS (
    SELECT *, CAST(CASE WHEN (CAST(n AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(fl AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(10000 * CAST(fl AS HUGEINT)) + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS rate FROM pairs
), acted AS (
    SELECT *, CASE WHEN rate >= 70 AND fa >= 50000 THEN 'FREEZE IMMEDIATELY'
                   WHEN rate >= 50 OR fa >= 25000 THEN 'ESCALATE TO COMPLIANCE'
                   WHEN rate >= 30 THEN 'ENHANCED MONITORING' ELSE 'FLAG FOR REVIEW' END AS recommended_actions
    FROM rated
)
SELECT a.account_id, c.full_name, c.country, c.kyc_status, a.account_type, a.account_status, a.current_balance,
       p.n AS total_transactions, p.fl AS flagged_transactions, p.rate AS flagged_rate_pct, p.fa AS flagged_amount,
       p.last_d AS last_transaction_date, p.recommended_actions
FROM acted p
LEFT JOIN dim_account a ON p.account_key = a.account_key
LEFT JOIN dim_customer c ON p.customer_key = c.customer_key
