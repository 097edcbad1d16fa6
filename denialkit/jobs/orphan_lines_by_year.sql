-- Lines without a header of the same claim-month, and how they might be explained.
WITH t AS (
  SELECT l.year, l.line_sbmtd_chrg_amt AS charge,
         NOT EXISTS (SELECT 1 FROM claim_headers h WHERE h.year = l.year AND h.month = l.month
                       AND h.bene_id = l.bene_id AND h.clm_id = l.clm_id) AS orphan,
         EXISTS (SELECT 1 FROM claim_headers h WHERE h.bene_id = l.bene_id AND h.clm_id = l.clm_id
                   AND (h.year <> l.year OR h.month <> l.month)) AS other_month,
         EXISTS (SELECT 1 FROM claim_headers h WHERE h.year = l.year AND h.month = l.month
                   AND h.clm_id = l.clm_id AND h.bene_id <> l.bene_id) AS other_bene
  FROM claim_lines l
)
SELECT year, count(*) AS lines,
       count(*) FILTER (WHERE orphan) AS orphan_lines,
       count(*) FILTER (WHERE orphan AND other_month) AS orphan_other_month,
       count(*) FILTER (WHERE orphan AND other_bene) AS orphan_other_bene,
       CAST(sum(charge) FILTER (WHERE orphan) AS DECIMAL(38, 2)) AS orphan_charge
FROM t GROUP BY year
