-- Denial panel left-joined to the provider-year attributes (empty ZIP as missing).
SELECT d.*, NULLIF(p.zip5, '') AS zip5, p.specialty, p.pos_inpat, p.pos_opd,
       p.npi_unq_benes, p.tin1_unq_benes
FROM {{provider_year_denials}} d
LEFT JOIN provider_years p USING (npi, year)
