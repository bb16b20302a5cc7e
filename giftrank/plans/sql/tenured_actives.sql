-- include: _audience_steps
SELECT * FROM tenured
