-- Estimation sample of the main fit: usable rows, unobserved cohorts recoded as
-- never treated, treated cohorts without a pre-period dropped.
WITH s AS (
  SELECT npi, year, cohort, den_rate_clm AS y, tot_claims AS w, ssastate AS cluster
  FROM {{analysis_panel}} p
  WHERE den_rate_clm IS NOT NULL AND cohort IS NOT NULL AND ssastate IS NOT NULL AND tot_claims > 0
), r AS (
  SELECT npi, year, y, w, cluster,
         CASE WHEN cohort = 10000 OR cohort IN (SELECT DISTINCT year FROM s) THEN cohort ELSE 10000 END AS cohort
  FROM s
), k AS (
  SELECT * FROM r
  WHERE cohort = 10000 OR cohort IN (SELECT cohort FROM r WHERE cohort <> 10000 AND year < cohort)
)
SELECT npi, year, cohort, CASE WHEN cohort <> 10000 THEN year - cohort END AS rel_year,
       cohort <> 10000 AND year - cohort <> -1 AS in_cell, y, w, cluster
FROM k
