-- include: _slate_steps
SELECT * FROM slate
