-- Attribute columns of each denial-panel row.
SELECT npi, year, den_rate_clm, tot_claims, zip5, specialty, pos_inpat, pos_opd,
       npi_unq_benes, tin1_unq_benes
FROM {{attributes_joined}} a
