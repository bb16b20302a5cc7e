-- include: _interaction_steps
SELECT * FROM totals WHERE account_id IN (SELECT account_id FROM audience_list WHERE account_id IS NOT NULL)
