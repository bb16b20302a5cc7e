-- include: _audience_steps
SELECT * FROM tenured WHERE account_id NOT IN (SELECT account_id FROM payers)
