-- One area code per municipality and start date.
SELECT co_municipio_ibge AS cod_ibge, try_strptime(dt_inicio_vigencia_cn, '%d/%m/%Y')::DATE AS valid_from, max(cn) AS cn
FROM areas_locais WHERE cod_ibge IS NOT NULL AND cn IS NOT NULL AND valid_from IS NOT NULL GROUP BY ALL
