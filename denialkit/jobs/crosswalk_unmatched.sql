-- Crosswalk ZIPs, those without a state and those without an area.
SELECT count(*) AS zips, count(*) FILTER (WHERE ssastate IS NULL) AS no_state,
       count(*) FILTER (WHERE area IS NULL) AS no_area
FROM {{zip_crosswalk}} x
