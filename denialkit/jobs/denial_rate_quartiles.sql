-- Claim denial rate summary with linearly interpolated quartiles.
SELECT min(den_rate_clm) AS min, quantile_cont(den_rate_clm, 0.25) AS q1,
       quantile_cont(den_rate_clm, 0.5) AS median, avg(den_rate_clm) AS mean,
       quantile_cont(den_rate_clm, 0.75) AS q3, max(den_rate_clm) AS max,
       count(*) - count(den_rate_clm) AS n_missing
FROM {{analysis_panel}} p
