SELECT * FROM (VALUES
  ('Lead Created', 1), ('Demo Scheduled', 2), ('Proposal Sent', 3), ('Contract Signed', 4),
  ('Closed Won', 5), ('Closed Lost', 6)
) AS stages(stage, stage_order)
