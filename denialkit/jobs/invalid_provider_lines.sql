-- Lines and charges per service year and kind of unusable provider identifier.
WITH k AS (
  SELECT year, line_sbmtd_chrg_amt AS charge,
         CASE WHEN prf_physn_npi IS NULL THEN 'null'
              WHEN rtrim(prf_physn_npi) = '' THEN 'blank'
              WHEN rtrim(prf_physn_npi) = '0000000000' THEN 'zeros'
              WHEN rtrim(prf_physn_npi) = '9999999999' THEN 'nines' END AS kind
  FROM claim_lines
)
SELECT year, kind, count(*) AS lines, CAST(sum(charge) AS DECIMAL(38, 2)) AS charge
FROM k WHERE kind IS NOT NULL GROUP BY year, kind
