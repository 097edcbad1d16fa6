-- Contractor timing per state without Virginia: area of the first source row,
-- least change year, three-valued any of the treated flag.
WITH t AS (
  SELECT * FROM mac_transitions WHERE state_name IS NOT NULL AND state_name <> 'Virginia'
), first_area AS (
  SELECT state, area FROM (
    SELECT state, area, row_number() OVER (PARTITION BY state ORDER BY src_row) AS rn FROM t
  ) WHERE rn = 1
)
SELECT t.state, f.area, min(t.first_treat_year) AS first_treat_year,
       CASE WHEN bool_or(t.ever_treated) THEN TRUE
            WHEN count(*) FILTER (WHERE t.ever_treated IS NULL) > 0 THEN NULL
            ELSE FALSE END AS ever_treated
FROM t JOIN first_area f USING (state)
GROUP BY t.state, f.area
