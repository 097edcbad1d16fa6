-- Distinct (year, month, beneficiary, claim, flag) of the claim headers.
SELECT DISTINCT year, month, bene_id, clm_id,
       CASE WHEN rtrim(carr_clm_pmt_dnl_cd) = '0' THEN 1 ELSE 0 END AS denied
FROM claim_headers
