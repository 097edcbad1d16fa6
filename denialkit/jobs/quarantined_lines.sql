-- One row per rejected line and reason.
SELECT bene_id, clm_id, line_num, prf_physn_npi, year, month, 'invalid_provider' AS reason
FROM claim_lines
WHERE prf_physn_npi IS NULL OR rtrim(prf_physn_npi) IN ('', '0000000000', '9999999999')
UNION ALL
SELECT l.bene_id, l.clm_id, l.line_num, l.prf_physn_npi, l.year, l.month, 'no_header'
FROM claim_lines l
WHERE NOT EXISTS (SELECT 1 FROM claim_headers h WHERE h.year = l.year AND h.month = l.month
                    AND h.bene_id = l.bene_id AND h.clm_id = l.clm_id)
