-- include: _interaction_steps
,
-- include: _slate_ctes
