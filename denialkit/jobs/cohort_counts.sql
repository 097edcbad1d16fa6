-- Analysis-panel rows per cohort.
SELECT cohort, count(*) AS rows FROM {{analysis_panel}} p GROUP BY cohort
