-- Providers whose yearly ZIPs fall in more than one area.
SELECT npi, count(DISTINCT area) > 1 AS moved FROM {{yearly_area}} y GROUP BY npi
