-- include: _audience_steps
SELECT * FROM first_logins
