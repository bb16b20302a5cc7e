-- include: _interaction_steps
SELECT account_id, event_time, reason, token FROM parsed WHERE quantity IS NULL
