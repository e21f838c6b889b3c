WITH facts AS (
    SELECT 'stg_estacoes_smp' AS model, codigo_ibge, prestadora FROM staged_stations
    UNION ALL SELECT 'stg_indicadores_rqual', codigo_ibge, prestadora FROM staged_indicators
)
SELECT model, codigo_ibge, if(cod_ibge IS NULL, 'no_municipality', 'no_area_code') AS problem,
       count(*) AS row_count, count(DISTINCT prestadora) AS carriers
FROM facts LEFT JOIN (SELECT DISTINCT cod_ibge, cn FROM places) ON codigo_ibge = cod_ibge
WHERE cn IS NULL GROUP BY ALL
