SELECT * FROM (VALUES
  ('active', 0, -9999999, 30), ('low_risk', 1, 31, 60), ('medium_risk', 2, 61, 90),
  ('high_risk', 3, 91, 9999999)
) AS bands(tier, weight, from_days, to_days)
