SELECT mesdatper, cod_ibge, prestadora, count(*) AS mart_rows,
       count(DISTINCT row(ano, mes, report.uf, report.municipio)) AS staged_rows,
       mart_rows // staged_rows AS municipality_rows,
       ifnull(string_agg(DISTINCT report.municipio, '|' ORDER BY report.municipio), '') AS spellings
FROM staged_indicators AS report JOIN staged_municipalities ON codigo_ibge = cod_ibge
WHERE mesdatper >= 202407
GROUP BY mesdatper, cod_ibge, prestadora HAVING mart_rows > 1
