-- The staged register with each row's current area code.
SELECT * FROM staged_municipalities LEFT JOIN staged_area_codes USING (cod_ibge)
