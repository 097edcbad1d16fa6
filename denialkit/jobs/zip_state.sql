-- Each ZIP's dominant county with its state, nulls for unknown counties.
SELECT d.zip5, d.fipscounty, c.ssastate, c.state_abbr
FROM {{dominant_county}} d
LEFT JOIN {{county_lookup}} c USING (fipscounty)
