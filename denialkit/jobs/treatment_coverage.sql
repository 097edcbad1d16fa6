-- Crosswalk ZIPs per treated flag, unknown included.
SELECT ever_treated, count(*) AS zips FROM {{zip_crosswalk}} x GROUP BY ever_treated
