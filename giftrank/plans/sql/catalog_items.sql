-- include: _interaction_steps
SELECT * FROM on_catalog
