-- include: _interaction_steps
SELECT account_id, item, quantity FROM keyed
