-- include: _slate_steps
SELECT account_id, gift_ids FROM gift_lists
