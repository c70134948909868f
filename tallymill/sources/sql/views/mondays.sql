SELECT DATE '2024-07-01' + (7 * week)::INT AS run_date FROM range(53) AS weeks(week)
