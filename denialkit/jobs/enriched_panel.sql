-- Analysis panel before dropping providers without a baseline area.
WITH a AS {{attributes_joined}},
bt AS {{baseline_treatment}},
mv AS {{movers}},
e AS (
  SELECT a.*, bt.ssastate, bt.state_abbr, bt.area, bt.first_treat_year, bt.ever_treated, mv.moved,
         a.pos_inpat + a.pos_opd AS hosp_based,
         ln(1 + a.npi_unq_benes) AS log_volume, ln(1 + a.tin1_unq_benes) AS log_tin,
         CASE WHEN bt.first_treat_year IS NULL THEN 10000
              WHEN bt.ever_treated THEN bt.first_treat_year
              WHEN NOT bt.ever_treated THEN 10000 END AS cohort
  FROM a LEFT JOIN bt USING (npi) LEFT JOIN mv USING (npi)
)
SELECT npi, year, tot_claims, den_claims, tot_lines, den_lines, sbmt_charge, den_charge,
       den_rate_clm, den_rate_line, zip5, specialty, pos_inpat, pos_opd, npi_unq_benes,
       tin1_unq_benes, ssastate, state_abbr, area, first_treat_year, ever_treated, moved,
       hosp_based, log_volume, log_tin, cohort,
       CASE WHEN cohort <> 10000 THEN year - cohort END AS rel_year
FROM e
