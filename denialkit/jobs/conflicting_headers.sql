-- Claim-months whose headers carry both a denied and a paid flag.
WITH h AS (
  SELECT year, month, bene_id, clm_id, count(*) AS header_rows,
         count(DISTINCT CASE WHEN rtrim(carr_clm_pmt_dnl_cd) = '0' THEN 1 ELSE 0 END) AS flags
  FROM claim_headers GROUP BY year, month, bene_id, clm_id
), l AS (
  SELECT year, month, bene_id, clm_id, count(*) AS line_rows
  FROM claim_lines GROUP BY year, month, bene_id, clm_id
)
SELECT h.year, h.month, h.bene_id, h.clm_id, h.header_rows, coalesce(l.line_rows, 0) AS line_rows
FROM h LEFT JOIN l USING (year, month, bene_id, clm_id)
WHERE h.flags = 2
