-- Provider-month measures summed to provider-years.
SELECT npi, year,
       CAST(sum(tot_claims) AS BIGINT) AS tot_claims, CAST(sum(den_claims) AS BIGINT) AS den_claims,
       CAST(sum(tot_lines) AS BIGINT) AS tot_lines, CAST(sum(den_lines) AS BIGINT) AS den_lines,
       CAST(sum(sbmt_charge) AS DECIMAL(38, 2)) AS sbmt_charge,
       CAST(sum(den_charge) AS DECIMAL(38, 2)) AS den_charge
FROM {{provider_month_denials}} m
GROUP BY npi, year
