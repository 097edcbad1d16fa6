-- Rows per table, service year and month for service years 2012 to 2014.
SELECT 'claim_headers' AS source, year, month, count(*) AS row_count
FROM claim_headers WHERE year BETWEEN 2012 AND 2014 GROUP BY year, month
UNION ALL
SELECT 'claim_lines', year, month, count(*)
FROM claim_lines WHERE year BETWEEN 2012 AND 2014 GROUP BY year, month
