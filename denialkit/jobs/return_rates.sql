-- Visits, and those followed by another of the same patient and provider within 12 months.
WITH joined AS (
  SELECT l.bene_id, l.prf_physn_npi AS npi, l.year, l.month, f.denied
  FROM claim_lines l
  JOIN {{claim_flags}} f
    ON l.year = f.year AND l.month = f.month AND l.bene_id = f.bene_id AND l.clm_id = f.clm_id
  WHERE l.year BETWEEN 2009 AND 2018 AND l.prf_physn_npi IS NOT NULL
    AND rtrim(l.prf_physn_npi) NOT IN ('', '0000000000', '9999999999')),
visits AS (
  SELECT bene_id, npi, year, month, max(denied) AS denied FROM joined GROUP BY ALL),
marked AS (
  SELECT v.year, v.denied, EXISTS (
    SELECT 1 FROM visits w WHERE w.bene_id = v.bene_id AND w.npi = v.npi
      AND (w.year * 12 + w.month) - (v.year * 12 + v.month) BETWEEN 1 AND 12) AS returned
  FROM visits v WHERE v.year <= 2017)
SELECT year, denied, count(*) AS visits, count(*) FILTER (returned) AS returned,
       count(*) FILTER (returned) / count(*) AS return_rate
FROM marked GROUP BY year, denied
