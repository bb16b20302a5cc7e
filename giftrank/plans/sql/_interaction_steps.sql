WITH
-- include: _interaction_ctes
