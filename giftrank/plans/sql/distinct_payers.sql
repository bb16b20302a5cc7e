-- include: _audience_steps
SELECT * FROM payers
