-- include: _audience_steps
SELECT * FROM built_audience
