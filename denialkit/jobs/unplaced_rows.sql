-- Rows dropped for want of a baseline area.
SELECT count(*) AS rows_before, count(*) FILTER (WHERE area IS NULL) AS rows_dropped,
       100.0 * count(*) FILTER (WHERE area IS NULL) / count(*) AS pct_dropped,
       count(*) FILTER (WHERE area IS NOT NULL) AS rows_left
FROM {{enriched_panel}} e
