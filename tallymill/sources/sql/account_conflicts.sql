SELECT * FROM (
  SELECT
    customer_id,
    count(DISTINCT [account_name]) AS account_name, count(DISTINCT [plan_type]) AS plan_type,
    count(DISTINCT [mrr]) AS mrr, count(DISTINCT [segment]) AS segment,
    count(DISTINCT [csm_owner]) AS csm_owner, count(DISTINCT [is_active]) AS is_active
  FROM clean_accounts
  GROUP BY customer_id
)
UNPIVOT (versions FOR column_name IN (account_name, plan_type, mrr, segment, csm_owner, is_active))
WHERE versions > 1
