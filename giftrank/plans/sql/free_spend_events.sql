-- include: _interaction_steps
SELECT * FROM spends
