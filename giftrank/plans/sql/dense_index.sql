-- include: _interaction_steps
SELECT 'account' AS kind, CAST(account_id AS VARCHAR) AS key, CAST(row_number() OVER (ORDER BY account_id) - 1 AS BIGINT) AS idx FROM (SELECT DISTINCT account_id FROM totals) UNION ALL SELECT 'item', item, CAST(row_number() OVER (ORDER BY item) - 1 AS BIGINT) FROM (SELECT DISTINCT item FROM totals)
