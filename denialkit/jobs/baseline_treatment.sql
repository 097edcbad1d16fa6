-- Treatment columns of each provider's baseline ZIP.
SELECT b.npi, b.zip5, x.ssastate, x.state_abbr, x.area, x.first_treat_year, x.ever_treated
FROM {{baseline_zip}} b LEFT JOIN {{zip_crosswalk}} x USING (zip5)
