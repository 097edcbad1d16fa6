-- Each valid line joined to every distinct flag row of its claim-month.
SELECT l.prf_physn_npi AS npi, l.year, l.month, l.clm_id, l.line_sbmtd_chrg_amt, f.denied
FROM claim_lines l
JOIN {{claim_flags}} f
  ON l.year = f.year AND l.month = f.month AND l.bene_id = f.bene_id AND l.clm_id = f.clm_id
WHERE l.prf_physn_npi IS NOT NULL
  AND rtrim(l.prf_physn_npi) NOT IN ('', '0000000000', '9999999999')
