-- Rows and providers per facility-share and volume subgroup.
WITH p AS {{analysis_panel}}, c AS {{subgroup_cuts}},
g AS (
  SELECT 'hosp-based: low' AS "group", npi FROM p, c WHERE hosp_based <= hosp_median
  UNION ALL SELECT 'hosp-based: high', npi FROM p, c WHERE hosp_based > hosp_median
  UNION ALL SELECT 'volume: low tercile', npi FROM p, c WHERE log_volume <= vol_t1
  UNION ALL SELECT 'volume: high tercile', npi FROM p, c WHERE log_volume > vol_t2
)
SELECT "group", count(*) AS rows, count(DISTINCT npi) AS n_npi FROM g GROUP BY "group"
