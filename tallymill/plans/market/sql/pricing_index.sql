SELECT week_ending, competitor, avg(avg_price) AS avg_pricing_index
FROM clean_reports
WHERE competitor IS NOT NULL
GROUP BY ALL
