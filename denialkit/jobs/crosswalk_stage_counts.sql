-- Row counts of the crosswalk stages.
SELECT 'dominant_county' AS stage, count(*) AS row_count FROM {{dominant_county}} a
UNION ALL SELECT 'county_lookup', count(*) FROM {{county_lookup}} b
UNION ALL SELECT 'crosswalk', count(*) FROM {{zip_crosswalk}} c
