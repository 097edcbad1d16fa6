-- ZIP counts per area and timing among Virginia ZIPs.
SELECT area, first_treat_year, ever_treated, count(*) AS zips
FROM {{zip_crosswalk}} x WHERE state_abbr = 'VA'
GROUP BY area, first_treat_year, ever_treated
