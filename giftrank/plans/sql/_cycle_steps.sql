WITH
-- include: _audience_ctes
,
-- include: _interaction_ctes
,
-- include: _slate_ctes
