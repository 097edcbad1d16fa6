-- Facility-based share and log volumes per provider-year.
SELECT npi, year, pos_inpat + pos_opd AS hosp_based,
       ln(1 + npi_unq_benes) AS log_volume, ln(1 + tin1_unq_benes) AS log_tin
FROM {{attributes_joined}} a
