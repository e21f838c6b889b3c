WITH required AS (
    SELECT model, unnest(names) AS column_name
    FROM (VALUES
        ('stg_ibge_municipios', ['cod_ibge', 'municipio', 'cod_uf', 'uf']),
        ('stg_areas_locais', ['cod_ibge', 'cn']),
        ('stg_estacoes_smp', ['prestadora', 'numero_estacao']),
        ('stg_indicadores_rqual', ['mesdatper', 'prestadora', 'codigo_ibge']),
        ('vw_erbs_br', ['prestadora']),
        ('vw_erbs_uf', ['uf', 'prestadora']),
        ('vw_erbs_cid', ['cidade', 'capital', 'prestadora']),
        ('vw_indicadores', ['mesdatper', 'cn', 'cidade'])
    ) AS declared (model, names)
),
outcomes AS (
    SELECT model, column_name, 'not_null' AS check_name, coalesce(sum(failing_rows), 0) AS failures
    FROM required LEFT JOIN check_not_null USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL
    SELECT model, 'cod_ibge', 'unique', count(cod_ibge)
    FROM (VALUES ('stg_ibge_municipios'), ('stg_areas_locais')) AS keyed (model) LEFT JOIN check_unique USING (model)
    GROUP BY model
    UNION ALL
    SELECT 'vw_indicadores', 'mesdatper', 'latest_period_matches_source',
           ((SELECT ifnull(max(mesdatper), -1) FROM indicator_mart)
               <> (SELECT ifnull(max(mesdatper), -1) FROM staged_indicators))::INT
)
SELECT model, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM outcomes
