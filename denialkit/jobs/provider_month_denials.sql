-- Provider-month denial measures over all service months.
WITH flags AS (
  SELECT DISTINCT year, month, bene_id, clm_id,
         CASE WHEN rtrim(carr_clm_pmt_dnl_cd) = '0' THEN 1 ELSE 0 END AS denied
  FROM claim_headers
), joined AS (
  SELECT l.prf_physn_npi AS npi, l.year, l.month, l.clm_id,
         l.line_sbmtd_chrg_amt AS charge, f.denied
  FROM claim_lines l
  JOIN flags f
    ON l.year = f.year AND l.month = f.month
   AND l.bene_id = f.bene_id AND l.clm_id = f.clm_id
  WHERE l.prf_physn_npi IS NOT NULL
    AND rtrim(l.prf_physn_npi) NOT IN ('', '0000000000', '9999999999')
)
SELECT npi, year, month,
       CAST(count(DISTINCT clm_id) AS BIGINT) AS tot_claims,
       CAST(count(DISTINCT CASE WHEN denied = 1 THEN clm_id END) AS BIGINT) AS den_claims,
       CAST(count(*) AS BIGINT) AS tot_lines,
       CAST(sum(denied) AS BIGINT) AS den_lines,
       CAST(sum(charge) AS DECIMAL(38, 2)) AS sbmt_charge,
       CAST(sum(denied * charge) AS DECIMAL(38, 2)) AS den_charge
FROM joined
GROUP BY npi, year, month
