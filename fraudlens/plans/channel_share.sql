-- Count and value per channel with shares of all rows and of all value.
-- Rounded figures use integer hundredths: sign * ((2|a| + |b|) // (2|b|)).
WITH g AS (
    SELECT channel,
           count(*) AS n,
           count(DISTINCT customer_key) AS dc,
           sum(amount_usd) AS vol,
           count(amount_usd) AS na,
           CAST(sum(amount_usd) * 100 AS HUGEINT) AS vol_cents
    FROM fact_transactions
    GROUP BY channel
), t AS (
    SELECT CAST(sum(n) AS HUGEINT) AS tn, CAST(sum(vol_cents) AS HUGEINT) AS tv FROM g
)
SELECT channel,
       n AS total_transactions,
       dc AS distinct_customers,
       vol AS total_volume,
       CAST(CASE WHEN na = 0 THEN NULL
                 ELSE sign(vol_cents) * ((2 * abs(vol_cents) + na) // (2 * na)) END AS DECIMAL(38,0)) * 0.01
           AS avg_transaction_amount,
       CAST(CASE WHEN tn = 0 THEN NULL
                 ELSE (2 * 10000 * CAST(n AS HUGEINT) + tn) // (2 * tn) END AS DECIMAL(38,0)) * 0.01
           AS transaction_pct,
       CAST(CASE WHEN tv = 0 OR tv IS NULL THEN NULL
                 ELSE sign(vol_cents) * sign(tv) * ((2 * 10000 * abs(vol_cents) + abs(tv)) // (2 * abs(tv))) END
            AS DECIMAL(38,0)) * 0.01 AS volume_pct
FROM g, t
ORDER BY total_volume DESC
