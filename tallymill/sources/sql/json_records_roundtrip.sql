SELECT * EXCLUDE (cents) FROM clean_accounts
