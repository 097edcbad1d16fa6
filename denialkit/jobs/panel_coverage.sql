-- Rows and providers per year of the analysis panel.
SELECT year, count(*) AS rows, count(DISTINCT npi) AS providers FROM {{analysis_panel}} p GROUP BY year
