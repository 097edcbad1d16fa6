-- The crosswalk as its CSV export reads back as text: missing as NA, booleans TRUE/FALSE.
SELECT zip5, fipscounty,
       coalesce(CAST(ssastate AS VARCHAR), 'NA') AS ssastate,
       coalesce(state_abbr, 'NA') AS state_abbr,
       coalesce(area, 'NA') AS area,
       coalesce(CAST(first_treat_year AS VARCHAR), 'NA') AS first_treat_year,
       CASE WHEN ever_treated THEN 'TRUE' WHEN NOT ever_treated THEN 'FALSE' ELSE 'NA' END AS ever_treated
FROM {{zip_crosswalk}} x
