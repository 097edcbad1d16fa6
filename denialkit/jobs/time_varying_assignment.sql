-- Provider-years placed by that year's ZIP.
SELECT a.npi, a.year, a.zip5, x.ssastate, x.area, x.first_treat_year, x.ever_treated,
       CASE WHEN x.ever_treated AND x.first_treat_year <= a.year THEN TRUE
            WHEN NOT x.ever_treated OR a.year < x.first_treat_year THEN FALSE END AS treated_now
FROM {{attributes_joined}} a JOIN {{zip_crosswalk}} x USING (zip5)
WHERE a.zip5 IS NOT NULL AND x.area IS NOT NULL
