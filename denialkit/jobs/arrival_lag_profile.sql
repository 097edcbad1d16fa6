-- Rows per source, service year and arrival lag in months, with cumulative shares.
WITH r AS (
  SELECT 'claim_headers' AS source, year,
         (year(rcvd_ts AT TIME ZONE 'UTC') * 12 + month(rcvd_ts AT TIME ZONE 'UTC')) - (year * 12 + month) AS lag_months
  FROM claim_headers
  UNION ALL
  SELECT 'claim_lines', year,
         (year(rcvd_ts AT TIME ZONE 'UTC') * 12 + month(rcvd_ts AT TIME ZONE 'UTC')) - (year * 12 + month)
  FROM claim_lines
), c AS (
  SELECT source, year, CAST(lag_months AS INTEGER) AS lag_months, count(*) AS rows
  FROM r GROUP BY source, year, lag_months
)
SELECT source, year, lag_months, rows,
       CAST(sum(rows) OVER (PARTITION BY source, year ORDER BY lag_months) AS DOUBLE)
         / sum(rows) OVER (PARTITION BY source, year) AS cum_share
FROM c
