-- One county per padded ZIP: highest business share, then total share, then first source row.
SELECT zip5, fipscounty FROM (
  SELECT zip5, fipscounty,
         row_number() OVER (PARTITION BY zip5
                            ORDER BY bus_ratio DESC NULLS LAST, tot_ratio DESC NULLS LAST, src_row) AS rn
  FROM {{normalized_zip_county}} z
) WHERE rn = 1
