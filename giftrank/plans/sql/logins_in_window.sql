-- include: _audience_steps
SELECT account_id, event_time FROM logins
