-- ZIP of each provider's earliest panel year with a ZIP.
SELECT npi, year AS base_year, zip5 FROM (
  SELECT npi, year, zip5, row_number() OVER (PARTITION BY npi ORDER BY year) AS rn
  FROM {{attributes_joined}} a WHERE zip5 IS NOT NULL
) WHERE rn = 1
