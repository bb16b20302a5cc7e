-- include: _interaction_steps
SELECT a.account_id, i.item, coalesce(t.quantity, 0)::BIGINT AS quantity FROM (SELECT DISTINCT account_id FROM totals) a CROSS JOIN (SELECT DISTINCT item FROM totals) i LEFT JOIN totals t ON t.account_id = a.account_id AND t.item = i.item
