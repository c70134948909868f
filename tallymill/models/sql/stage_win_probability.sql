SELECT * FROM stage_outlooks
