-- The same result in DuckDB SQL, as an independent check, with the eight groupings written out.
SELECT grouping(f.channel) AS all_channels, grouping(l.country) AS all_countries, grouping(d.year_number) AS all_months,
       f.channel, l.country, d.year_number, d.month_number, count(*) AS transactions,
       count(DISTINCT f.customer_key) AS customers, count(*) FILTER (f.is_flagged = 1) AS flagged,
       sum(f.amount_usd) AS total_volume, coalesce(sum(f.amount_usd) FILTER (f.is_flagged = 1), 0) AS flagged_volume
FROM fact_transactions f
LEFT JOIN dim_location l ON f.location_key = l.location_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY GROUPING SETS (
    (f.channel, l.country, d.year_number, d.month_number), (f.channel, l.country), (f.channel, d.year_number, d.month_number),
    (l.country, d.year_number, d.month_number), (f.channel), (l.country), (d.year_number, d.month_number), ()
)
