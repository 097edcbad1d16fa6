-- Provider-year denial panel, 2009 to 2018: distinct claim-month flags joined
-- to lines of valid providers, distinct claims per provider-month summed over
-- the months of the year, then the two denial rates.
WITH flags AS (
  SELECT DISTINCT year, month, bene_id, clm_id,
         CASE WHEN rtrim(carr_clm_pmt_dnl_cd) = '0' THEN 1 ELSE 0 END AS denied
  FROM claim_headers
  WHERE year BETWEEN 2009 AND 2018
), joined AS (
  SELECT l.prf_physn_npi AS npi, l.year, l.month, l.clm_id,
         l.line_sbmtd_chrg_amt AS charge, f.denied
  FROM claim_lines l
  JOIN flags f
    ON l.year = f.year AND l.month = f.month
   AND l.bene_id = f.bene_id AND l.clm_id = f.clm_id
  WHERE l.year BETWEEN 2009 AND 2018
    AND l.prf_physn_npi IS NOT NULL
    AND rtrim(l.prf_physn_npi) NOT IN ('', '0000000000', '9999999999')
), monthly AS (
  SELECT npi, year, month,
         count(DISTINCT clm_id) AS tot_claims,
         count(DISTINCT CASE WHEN denied = 1 THEN clm_id END) AS den_claims,
         count(*) AS tot_lines,
         sum(denied) AS den_lines,
         sum(charge) AS sbmt_charge,
         sum(denied * charge) AS den_charge
  FROM joined
  GROUP BY npi, year, month
)
SELECT npi, year,
       CAST(sum(tot_claims) AS BIGINT) AS tot_claims,
       CAST(sum(den_claims) AS BIGINT) AS den_claims,
       CAST(sum(tot_lines) AS BIGINT) AS tot_lines,
       CAST(sum(den_lines) AS BIGINT) AS den_lines,
       CAST(sum(sbmt_charge) AS DECIMAL(38, 2)) AS sbmt_charge,
       CAST(sum(den_charge) AS DECIMAL(38, 2)) AS den_charge,
       CAST(sum(den_claims) AS DOUBLE) / sum(tot_claims) AS den_rate_clm,
       CAST(sum(den_lines) AS DOUBLE) / sum(tot_lines) AS den_rate_line
FROM monthly
GROUP BY npi, year
