-- Treated and never-treated providers in their first year with a ZIP.
WITH base AS (
  SELECT * FROM {{analysis_panel}} p WHERE zip5 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY npi ORDER BY year) = 1),
long AS (
  SELECT CASE WHEN cohort = 10000 THEN 'never' WHEN year < cohort THEN 'treated' END AS grp,
         unnest(['den_rate_clm', 'tot_claims', 'hosp_based', 'log_volume', 'log_tin']) AS variable,
         unnest([den_rate_clm, tot_claims::DOUBLE, hosp_based, log_volume, log_tin]) AS value
  FROM base),
stats AS (
  SELECT grp, variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd
  FROM long WHERE grp IS NOT NULL GROUP BY ALL HAVING count(value) >= 11),
names AS (SELECT unnest(['den_rate_clm', 'tot_claims', 'hosp_based', 'log_volume', 'log_tin']) AS variable)
SELECT v.variable, t.n AS n_treated, t.mean AS mean_treated, t.sd AS sd_treated,
       n.n AS n_never, n.mean AS mean_never, n.sd AS sd_never,
       (t.mean - n.mean) / nullif(sqrt((t.sd ^ 2 + n.sd ^ 2) / 2), 0) AS std_diff
FROM names v
LEFT JOIN stats t ON t.variable = v.variable AND t.grp = 'treated'
LEFT JOIN stats n ON n.variable = v.variable AND n.grp = 'never'
