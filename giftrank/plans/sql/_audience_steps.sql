WITH
-- include: _audience_ctes
