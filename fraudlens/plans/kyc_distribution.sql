-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths:
-- sign(a) * sign(b) * ((2|a| + |b|) // (2|b|)), half away from zero.
-- Transactions, value and customers per KYC status, from every customer (an idle customer counts once).
WITH g AS (
    SELECT c.kyc_status, count(*) AS tx, sum(f.amount_usd) AS vol, count(f.amount_usd) AS k,
           count(DISTINCT c.customer_key) AS cust
    FROM dim_customer c LEFT JOIN fact_transactions f ON c.customer_key = f.customer_key
    GROUP BY c.kyc_status
), t AS (SELECT sum(tx) AS ttx, sum(vol) AS tvol, sum(cust) AS tcust FROM g)
SELECT kyc_status, tx AS total_transactions, vol AS total_volume,
       CAST(CASE WHEN (CAST(k AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((vol) * 100 AS HUGEINT)) * sign(CAST(k AS HUGEINT)) * ((2 * abs(CAST((vol) * 100 AS HUGEINT)) + abs(CAST(k AS HUGEINT))) // (2 * abs(CAST(k AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS avg_transaction_amount,
       CAST(CASE WHEN (CAST(ttx AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(tx AS HUGEINT)) * sign(CAST(ttx AS HUGEINT)) * ((2 * abs(10000 * CAST(tx AS HUGEINT)) + abs(CAST(ttx AS HUGEINT))) // (2 * abs(CAST(ttx AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS transaction_pct,
       CAST(CASE WHEN (CAST((tvol) * 100 AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST((vol) * 100 AS HUGEINT)) * sign(CAST((tvol) * 100 AS HUGEINT)) * ((2 * abs(10000 * CAST((vol) * 100 AS HUGEINT)) + abs(CAST((tvol) * 100 AS HUGEINT))) // (2 * abs(CAST((tvol) * 100 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS volume_pct,
       CAST(CASE WHEN (CAST(tcust AS HUGEINT)) = 0 THEN NULL ELSE sign(10000 * CAST(cust AS HUGEINT)) * sign(CAST(tcust AS HUGEINT)) * ((2 * abs(10000 * CAST(cust AS HUGEINT)) + abs(CAST(tcust AS HUGEINT))) // (2 * abs(CAST(tcust AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS customer_pct
FROM g, t
