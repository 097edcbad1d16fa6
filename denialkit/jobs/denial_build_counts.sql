-- Labelled row counts of the denial build.
WITH panel AS {{provider_year_denials}}
SELECT 'headers' AS label, count(*) AS row_count FROM claim_headers WHERE year BETWEEN 2009 AND 2018
UNION ALL SELECT 'lines', count(*) FROM claim_lines WHERE year BETWEEN 2009 AND 2018
UNION ALL SELECT 'year ' || CAST(year AS VARCHAR) || ' npi-rows', count(*) FROM panel GROUP BY year
UNION ALL SELECT 'final panel npi-years', count(*) FROM panel
