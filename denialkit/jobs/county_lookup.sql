-- County to state: padded county, numeric state code (truncated), first usable row per county.
SELECT fipscounty, ssastate, state_abbr FROM (
  SELECT fipscounty, ssastate, state_abbr,
         row_number() OVER (PARTITION BY fipscounty ORDER BY src_row) AS rn
  FROM (
    SELECT CASE WHEN length(fipscounty) < 5 THEN lpad(fipscounty, 5, '0') ELSE fipscounty END AS fipscounty,
           CAST(trunc(TRY_CAST(trim(ssastate) AS DOUBLE)) AS INTEGER) AS ssastate,
           state AS state_abbr, src_row
    FROM county_state
  ) WHERE ssastate IS NOT NULL
) WHERE rn = 1
