"""Sales analytics: the daily funnel and KPI job, and reports on the event archive."""
