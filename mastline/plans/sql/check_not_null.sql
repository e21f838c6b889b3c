SELECT model, column_name, cod_ibge::BIGINT AS cod_ibge, prestadora::VARCHAR AS prestadora, mesdatper::INT AS mesdatper,
       count(*) AS failing_rows
FROM (
    SELECT 'stg_ibge_municipios', 'cod_ibge', cod_ibge, NULL, NULL FROM staged_municipalities WHERE cod_ibge IS NULL
    UNION ALL SELECT 'stg_ibge_municipios', 'municipio', cod_ibge, NULL, NULL
    FROM staged_municipalities WHERE municipio IS NULL
    UNION ALL SELECT 'stg_ibge_municipios', 'cod_uf', cod_ibge, NULL, NULL
    FROM staged_municipalities WHERE cod_uf IS NULL
    UNION ALL SELECT 'stg_ibge_municipios', 'uf', cod_ibge, NULL, NULL FROM staged_municipalities WHERE uf IS NULL
    UNION ALL SELECT 'stg_areas_locais', 'cod_ibge', cod_ibge, NULL, NULL FROM staged_area_codes WHERE cod_ibge IS NULL
    UNION ALL SELECT 'stg_areas_locais', 'cn', cod_ibge, NULL, NULL FROM staged_area_codes WHERE cn IS NULL
    UNION ALL SELECT 'stg_estacoes_smp', 'prestadora', codigo_ibge, prestadora, NULL
    FROM staged_stations WHERE prestadora IS NULL
    UNION ALL SELECT 'stg_estacoes_smp', 'numero_estacao', codigo_ibge, prestadora, NULL
    FROM staged_stations WHERE numero_estacao IS NULL
    UNION ALL SELECT 'stg_indicadores_rqual', 'mesdatper', codigo_ibge, prestadora, mesdatper
    FROM staged_indicators WHERE mesdatper IS NULL
    UNION ALL SELECT 'stg_indicadores_rqual', 'prestadora', codigo_ibge, prestadora, mesdatper
    FROM staged_indicators WHERE prestadora IS NULL
    UNION ALL SELECT 'stg_indicadores_rqual', 'codigo_ibge', codigo_ibge, prestadora, mesdatper
    FROM staged_indicators WHERE codigo_ibge IS NULL
    UNION ALL SELECT 'vw_erbs_br', 'prestadora', NULL, prestadora, NULL FROM national_mart WHERE prestadora IS NULL
    UNION ALL SELECT 'vw_erbs_uf', 'uf', NULL, prestadora, NULL FROM state_mart WHERE uf IS NULL
    UNION ALL SELECT 'vw_erbs_uf', 'prestadora', NULL, prestadora, NULL FROM state_mart WHERE prestadora IS NULL
    UNION ALL SELECT 'vw_erbs_cid', 'cidade', cod_ibge, prestadora, NULL FROM city_mart WHERE cidade IS NULL
    UNION ALL SELECT 'vw_erbs_cid', 'capital', cod_ibge, prestadora, NULL FROM city_mart WHERE capital IS NULL
    UNION ALL SELECT 'vw_erbs_cid', 'prestadora', cod_ibge, prestadora, NULL FROM city_mart WHERE prestadora IS NULL
    UNION ALL SELECT 'vw_indicadores', 'mesdatper', cod_ibge, prestadora, mesdatper
    FROM indicator_mart WHERE mesdatper IS NULL
    UNION ALL SELECT 'vw_indicadores', 'cn', cod_ibge, prestadora, mesdatper FROM indicator_mart WHERE cn IS NULL
    UNION ALL SELECT 'vw_indicadores', 'cidade', cod_ibge, prestadora, mesdatper
    FROM indicator_mart WHERE cidade IS NULL
) AS offenders (model, column_name, cod_ibge, prestadora, mesdatper)
GROUP BY ALL
