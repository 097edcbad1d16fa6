-- Denial-panel rows that found a practice ZIP.
SELECT count(*) AS rows, count(zip5) AS matched, 100.0 * count(zip5) / count(*) AS pct
FROM {{attributes_joined}} a
