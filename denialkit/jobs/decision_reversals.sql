-- First and final payment decisions of claims that differ.
WITH flags AS (
  SELECT DISTINCT year, month, bene_id, clm_id, rcvd_ts,
         CASE WHEN rtrim(carr_clm_pmt_dnl_cd) = '0' THEN 1 ELSE 0 END AS denied
  FROM claim_headers),
ends AS (
  SELECT year, month, bene_id, clm_id, min(rcvd_ts) AS first_ts, max(rcvd_ts) AS last_ts FROM flags GROUP BY ALL),
decisions AS (
  SELECT e.*, (SELECT max(denied) FROM flags f WHERE f.year = e.year AND f.month = e.month AND f.bene_id = e.bene_id
                 AND f.clm_id = e.clm_id AND f.rcvd_ts = e.first_ts) AS first_denied,
         (SELECT max(denied) FROM flags f WHERE f.year = e.year AND f.month = e.month AND f.bene_id = e.bene_id
            AND f.clm_id = e.clm_id AND f.rcvd_ts = e.last_ts) AS final_denied
  FROM ends e),
turned AS (
  SELECT d.year, d.month, d.bene_id, d.clm_id, d.first_denied,
         (epoch_us(min(f.rcvd_ts)) - epoch_us(d.first_ts)) / 86400000000.0 AS days
  FROM decisions d JOIN flags f
    ON f.year = d.year AND f.month = d.month AND f.bene_id = d.bene_id AND f.clm_id = d.clm_id
   AND f.rcvd_ts > d.first_ts AND f.denied <> d.first_denied
  WHERE d.first_denied <> d.final_denied
  GROUP BY d.year, d.month, d.bene_id, d.clm_id, d.first_denied, d.first_ts),
charges AS (
  SELECT t.year, t.first_denied, sum(l.line_sbmtd_chrg_amt) AS reversed_charge
  FROM turned t JOIN claim_lines l USING (year, month, bene_id, clm_id) GROUP BY ALL),
medians AS (
  SELECT year, first_denied, count(*) AS reversed, median(days) AS median_days FROM turned GROUP BY ALL)
SELECT d.year, d.first_denied, count(*) AS claims, coalesce(any_value(m.reversed), 0) AS reversed,
       coalesce(any_value(m.reversed), 0) / count(*) AS reversal_rate,
       any_value(m.median_days) AS median_days, any_value(c.reversed_charge) AS reversed_charge
FROM decisions d
LEFT JOIN medians m ON m.year = d.year AND m.first_denied = d.first_denied
LEFT JOIN charges c ON c.year = d.year AND c.first_denied = d.first_denied
GROUP BY d.year, d.first_denied
