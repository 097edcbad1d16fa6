-- Claim-weighted denial rate per baseline area and year.
SELECT area, year, count(DISTINCT npi) AS providers, CAST(sum(tot_claims) AS BIGINT) AS tot_claims,
       CAST(sum(den_claims) AS BIGINT) AS den_claims,
       CASE WHEN sum(tot_claims) <> 0 THEN CAST(sum(den_claims) AS DOUBLE) / sum(tot_claims) END AS den_rate
FROM {{analysis_panel}} p GROUP BY area, year
