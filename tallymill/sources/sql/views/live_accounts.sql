SELECT DISTINCT * FROM clean_accounts WHERE is_active
