-- Area of every provider-year with a practice ZIP.
SELECT a.npi, a.year, a.zip5, x.area
FROM {{attributes_joined}} a LEFT JOIN {{zip_crosswalk}} x USING (zip5)
WHERE a.zip5 IS NOT NULL
