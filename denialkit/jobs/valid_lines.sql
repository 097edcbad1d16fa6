-- Service lines whose performing provider is usable.
SELECT bene_id, clm_id, line_num, prf_physn_npi, line_sbmtd_chrg_amt, year, month, rcvd_ts
FROM claim_lines
WHERE prf_physn_npi IS NOT NULL
  AND rtrim(prf_physn_npi) NOT IN ('', '0000000000', '9999999999')
