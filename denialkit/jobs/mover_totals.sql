-- Movers and providers in the analysis panel.
SELECT count(DISTINCT CASE WHEN moved THEN npi END) AS movers, count(DISTINCT npi) AS providers
FROM {{analysis_panel}} p
