-- include: _audience_steps
SELECT 1 AS step_no, 'active' AS step, (SELECT count(DISTINCT account_id) FROM first_logins)::BIGINT AS accounts
UNION ALL SELECT 2, 'tenured', (SELECT count(DISTINCT account_id) FROM tenured)::BIGINT
UNION ALL SELECT 3, 'cooled', (SELECT count(DISTINCT account_id) FROM cooled)::BIGINT
UNION ALL SELECT 4, 'audience', (SELECT count(DISTINCT account_id) FROM built_audience)::BIGINT
