-- Virginia ZIPs after the county rules.
SELECT zip5, fipscounty, area, first_treat_year, ever_treated
FROM {{zip_crosswalk}} x WHERE state_abbr = 'VA'
