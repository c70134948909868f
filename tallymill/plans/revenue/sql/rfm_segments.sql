SELECT
  rfm_segment, count(*) AS customers, avg(recency_days) AS mean_recency_days,
  avg(frequency) AS mean_frequency, sum(round(monetary * 100)::BIGINT) / 100 AS total_monetary
FROM rfm_runs
WHERE run = 'all'
GROUP BY rfm_segment
