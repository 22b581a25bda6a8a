-- The same result in DuckDB SQL, as an independent check. Rounded figures use integer hundredths.
-- The simplest combinations of traits of which at least 90% of the transactions are flagged.
WITH f AS (
    SELECT channel AS a, transaction_type AS b,
           CASE WHEN transaction_hour BETWEEN 1 AND 4 THEN 'Off_Hours [1AM-4AM]' WHEN transaction_hour BETWEEN 8 AND 18 THEN 'Business_Hours [8AM-6PM]' ELSE 'Other Hours' END AS c,
           CASE WHEN m.is_shell_merchant = 1 THEN 'Yes' ELSE 'No' END AS d, CASE WHEN l.is_high_risk_country = 1 THEN 'Yes' ELSE 'No' END AS e,
           is_flagged, amount_usd
    FROM fact_transactions t LEFT JOIN dim_merchant m USING (merchant_key) LEFT JOIN dim_location l USING (location_key)
), cubed AS (
    SELECT a, b, c, d, e, grouping(a, b, c, d, e) AS opened, count(*) AS n, count(*) FILTER (is_flagged = 1) AS hits, sum(amount_usd) FILTER (is_flagged = 1) AS volume
    FROM f GROUP BY CUBE (a, b, c, d, e)
), good AS (
    SELECT * FROM cubed
    WHERE opened < 31 AND 1000 * n >= (SELECT count(*) FROM f) AND 10 * hits >= 9 * n
      AND (a IS NOT NULL OR opened & 16 > 0) AND (b IS NOT NULL OR opened & 8 > 0)
)
SELECT a AS channel, b AS transaction_type, c AS time_window, d AS is_shell_merchant, e AS is_high_risk_country, n AS transactions, hits AS flagged,
       CAST((20000 * hits + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS flagged_pct,
       CAST((20000 * hits + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS caught_pct, volume AS flagged_volume
FROM good g, (SELECT count(*) AS total FROM f WHERE is_flagged = 1)
WHERE NOT EXISTS (
    SELECT 1 FROM good s
    WHERE s.opened != g.opened AND (s.a IS NULL OR s.a = g.a) AND (s.b IS NULL OR s.b = g.b) AND (s.c IS NULL OR s.c = g.c)
      AND (s.d IS NULL OR s.d = g.d) AND (s.e IS NULL OR s.e = g.e)
)
