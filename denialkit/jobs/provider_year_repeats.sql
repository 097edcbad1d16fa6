-- (npi, year) keys repeated in the denial panel or in the attributes.
SELECT 'denials' AS source, npi, year, count(*) AS rows
FROM {{provider_year_denials}} d GROUP BY npi, year HAVING count(*) > 1
UNION ALL
SELECT 'provider_years', npi, year, count(*) FROM provider_years GROUP BY npi, year HAVING count(*) > 1
