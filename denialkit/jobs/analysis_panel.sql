-- Analysis panel: placed providers only.
SELECT * FROM {{enriched_panel}} e WHERE area IS NOT NULL
