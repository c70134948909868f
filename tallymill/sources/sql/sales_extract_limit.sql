SELECT
  request_date,
  row_number() OVER (day ORDER BY fetched_at, payload_id, record_index)::INT AS record_rank,
  payload_id, record_index, customer_id,
  greatest(count(*) OVER day - 10000, 0) AS records_cut
FROM sales_records
WINDOW day AS (PARTITION BY request_date)
QUALIFY record_rank <= 10000
