-- Claim-weighted mean denial rate per cohort and year.
SELECT cohort, year, CASE WHEN cohort <> 10000 THEN year - cohort END AS rel_year,
       count(*) AS rows, count(DISTINCT npi) AS providers, CAST(sum(tot_claims) AS BIGINT) AS weight,
       sum(tot_claims * den_rate_clm) / sum(tot_claims) AS mean_rate
FROM {{analysis_panel}} p
WHERE cohort IS NOT NULL AND den_rate_clm IS NOT NULL AND tot_claims > 0
GROUP BY cohort, year
