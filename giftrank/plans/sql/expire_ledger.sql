-- include: _audience_steps
SELECT * FROM expired
