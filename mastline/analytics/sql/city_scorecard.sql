WITH latest AS (
    SELECT DISTINCT ON (codigo_ibge, prestadora) codigo_ibge, prestadora, mesdatper AS latest_period,
           count(*) OVER (PARTITION BY codigo_ibge, prestadora, mesdatper)::INT AS indicators,
           indicador AS weakest_indicator, valor AS weakest_value
    FROM indicator_readings ORDER BY mesdatper DESC, valor, indicador
)
SELECT codigo_ibge, prestadora,
       CASE WHEN stations IS NULL THEN 'quality_only' WHEN indicators IS NULL THEN 'stations_only'
           ELSE 'both' END AS presence,
       ifnull(stations, 0) AS stations, ifnull(stations_5g, 0) AS stations_5g,
       latest_period, indicators, weakest_indicator, weakest_value
FROM network_sizes FULL JOIN latest USING (codigo_ibge, prestadora)
