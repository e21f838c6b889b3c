WITH outcomes AS (
    SELECT 'estacoes_smp' AS table_name, CASE
        WHEN geracao IS NULL THEN 'no_generation'
        WHEN cod_ibge IS NULL THEN 'no_municipality'
        WHEN geracao NOT IN ('2G', '3G', '4G', '5G') THEN 'other_generation'
        WHEN numero_estacao IS NULL THEN 'no_number'
        ELSE 'counted' END AS outcome
    FROM staged_stations LEFT JOIN distinct_cities ON codigo_ibge = cod_ibge
    UNION ALL
    SELECT 'indicadores_rqual', CASE
        WHEN servico IS DISTINCT FROM 'Telefonia Móvel' THEN 'other_service'
        WHEN tipo IS DISTINCT FROM 'Indicador IQS' THEN 'other_type'
        WHEN cod_ibge IS NULL THEN 'no_municipality'
        WHEN ifnull(TRY_CAST(concat(ano, printf('%02d', mes)[:2]) AS INT), 0) < 202407 THEN 'early_period'
        WHEN ifnull(upper(trim(indicador)), '') NOT SIMILAR TO 'IND[1-8]' THEN 'other_indicator'
        WHEN TRY_CAST(translate(resultado, ',', '.') AS DOUBLE) IS NULL THEN 'no_result'
        ELSE 'counted' END
    FROM indicadores_rqual LEFT JOIN distinct_cities ON codigo_ibge = cod_ibge
)
SELECT table_name, outcome, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM outcomes GROUP BY table_name, outcome
