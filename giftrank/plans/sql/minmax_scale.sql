-- include: _interaction_steps
SELECT * FROM weights
