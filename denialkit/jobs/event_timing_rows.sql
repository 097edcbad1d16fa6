-- Cohort and relative year of every provider-year before the area filter.
SELECT npi, year, cohort, rel_year FROM {{enriched_panel}} e
