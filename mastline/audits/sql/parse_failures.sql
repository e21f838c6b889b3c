SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM (
    SELECT 'indicadores_rqual', 'resultado', resultado
    FROM indicadores_rqual WHERE TRY_CAST(translate(resultado, ',', '.') AS DOUBLE) IS NULL
    UNION ALL SELECT 'indicadores_rqual', 'numero_de_medidas', numero_de_medidas
    FROM indicadores_rqual WHERE TRY_CAST(numero_de_medidas AS INT) IS NULL
    UNION ALL SELECT 'indicadores_rqual', 'numero_de_coletores', numero_de_coletores
    FROM indicadores_rqual WHERE TRY_CAST(numero_de_coletores AS INT) IS NULL
    UNION ALL SELECT 'areas_locais', 'dt_inicio_vigencia_cn', dt_inicio_vigencia_cn
    FROM areas_locais WHERE try_strptime(dt_inicio_vigencia_cn, '%d/%m/%Y') IS NULL
    UNION ALL SELECT 'estacoes_smp', 'data_licenciamento', data_licenciamento
    FROM estacoes_smp WHERE try_strptime(data_licenciamento, '%d/%m/%Y') IS NULL
) AS failed (table_name, column_name, raw_value)
WHERE raw_value IS NOT NULL
GROUP BY ALL
