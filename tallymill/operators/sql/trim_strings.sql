SELECT
  customer_id, trim(account_name, blank) AS account_name, trim(plan_type, blank) AS plan_type,
  trim(segment, blank) AS segment, trim(csm_owner, blank) AS csm_owner, is_active
FROM customer_accounts, white_space
