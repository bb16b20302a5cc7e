-- include: _cycle_steps
SELECT account_id, claimed_on FROM refreshed WHERE CAST(account_id AS VARCHAR) NOT IN (SELECT account_id FROM offers)
UNION ALL
SELECT CAST(account_id AS BIGINT), CAST(NULL AS DATE) FROM offers
