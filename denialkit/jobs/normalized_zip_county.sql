-- ZIP-to-county rows with codes padded to five characters (never shortened).
SELECT CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zip5,
       CASE WHEN length(county) < 5 THEN lpad(county, 5, '0') ELSE county END AS fipscounty,
       CAST(bus_ratio AS DOUBLE) AS bus_ratio, CAST(tot_ratio AS DOUBLE) AS tot_ratio, src_row
FROM zip_county
