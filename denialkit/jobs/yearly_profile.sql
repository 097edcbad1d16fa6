-- Per-year distribution of five panel measures.  Percentiles follow the
-- empirical distribution with averaging at jumps: for p = k/10 and n values,
-- ranks n*k/10 and n*k/10 + 1 are averaged when n*k/10 is whole, else rank
-- ceil(n*k/10) is taken.
WITH panel AS {{provider_year_denials}},
long AS (
  SELECT year, 'tot_claims' AS variable, CAST(tot_claims AS DOUBLE) AS value FROM panel
  UNION ALL SELECT year, 'den_claims', CAST(den_claims AS DOUBLE) FROM panel
  UNION ALL SELECT year, 'den_rate_clm', den_rate_clm FROM panel
  UNION ALL SELECT year, 'den_rate_line', den_rate_line FROM panel
  UNION ALL SELECT year, 'sbmt_charge', CAST(sbmt_charge AS DOUBLE) FROM panel
), ranked AS (
  SELECT year, variable, value,
         row_number() OVER (PARTITION BY year, variable ORDER BY value) AS r,
         count(*) OVER (PARTITION BY year, variable) AS n
  FROM long WHERE value IS NOT NULL
), pick AS (
  SELECT year, variable,
         avg(value) FILTER (WHERE (n % 10 = 0 AND r IN (n // 10, n // 10 + 1))
                               OR (n % 10 <> 0 AND r = (n + 9) // 10)) AS p10,
         avg(value) FILTER (WHERE (n % 2 = 0 AND r IN (n // 2, n // 2 + 1))
                               OR (n % 2 <> 0 AND r = (n + 1) // 2)) AS p50,
         avg(value) FILTER (WHERE ((9 * n) % 10 = 0 AND r IN ((9 * n) // 10, (9 * n) // 10 + 1))
                               OR ((9 * n) % 10 <> 0 AND r = (9 * n + 9) // 10)) AS p90
  FROM ranked GROUP BY year, variable
), stats AS (
  SELECT year, variable, count(value) AS n, count(*) - count(value) AS nmiss,
         avg(value) AS mean, min(value) AS min, max(value) AS max
  FROM long GROUP BY year, variable
)
SELECT s.year, s.variable, s.n, s.nmiss, s.mean, s.min, p.p10, p.p50, p.p90, s.max
FROM stats s LEFT JOIN pick p USING (year, variable)
