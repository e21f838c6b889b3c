SELECT 'stg_ibge_municipios' AS model, cod_ibge, count(*) AS occurrences,
       count(DISTINCT row(municipio, cod_uf, uf)) AS distinct_rows
FROM staged_municipalities WHERE cod_ibge IS NOT NULL GROUP BY cod_ibge HAVING count(*) > 1
UNION ALL
SELECT 'stg_areas_locais', cod_ibge, count(*), count(DISTINCT row(cn))
FROM staged_area_codes WHERE cod_ibge IS NOT NULL GROUP BY cod_ibge HAVING count(*) > 1
