-- include: _interaction_steps
SELECT account_id, item, weight,
       CAST('0x' || substr(md5('0|' || CAST(account_id AS VARCHAR) || '|' || item), 1, 8) AS BIGINT) / 4294967296.0 >= 0.8 AS in_test
FROM weights
