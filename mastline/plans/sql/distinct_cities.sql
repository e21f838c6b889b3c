-- One row per municipality code.
SELECT cod_ibge, min(municipio) AS cidade, min(cod_uf) AS cod_uf
FROM staged_municipalities WHERE cod_ibge IS NOT NULL GROUP BY cod_ibge
