-- Cohort-year means with cells of fewer than 11 providers masked.
SELECT cohort, year, providers < 11 AS masked,
       CASE WHEN providers >= 11 THEN providers END AS providers,
       CASE WHEN providers >= 11 THEN weight END AS weight,
       CASE WHEN providers >= 11 THEN mean_rate END AS mean_rate
FROM {{cohort_year_means}} m
