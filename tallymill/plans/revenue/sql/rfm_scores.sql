SELECT * EXCLUDE (run) FROM rfm_runs WHERE run = 'all'
