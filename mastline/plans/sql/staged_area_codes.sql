SELECT DISTINCT ON (cod_ibge) co_municipio_ibge::BIGINT AS cod_ibge, cn::INT AS cn
FROM areas_locais
WHERE upper(trim(vigente)) = 'SIM'
ORDER BY try_strptime(dt_inicio_vigencia_cn, '%d/%m/%Y') DESC NULLS LAST, cn::INT DESC NULLS LAST
