SELECT 'account' AS kind, CAST(account_id AS VARCHAR) AS key, factors, bias FROM account_factors
UNION ALL
SELECT 'item', item, factors, bias FROM item_factors
