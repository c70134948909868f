SELECT * FROM joined_activity
