SELECT * EXCLUDE (cents) REPLACE (
  coalesce(mrr, 0) AS mrr, coalesce(csm_owner, 'unassigned') AS csm_owner,
  coalesce(is_active, false) AS is_active
)
FROM clean_accounts
