WITH observations AS (
    SELECT codigo_ibge, prestadora, indicador, avg(valor) AS quality, ln(stations) AS size,
           stations_5g / stations AS modern
    FROM indicator_readings JOIN network_sizes USING (codigo_ibge, prestadora) GROUP BY ALL
),
measured AS (
    SELECT prestadora, indicador, count(*) AS cities, count(*) >= 3 AND max(quality) - min(quality) >= 1e-9 AS enough,
           CASE WHEN enough AND max(size) - min(size) >= 1e-9 THEN corr(quality, size) END AS with_size,
           CASE WHEN enough AND max(modern) - min(modern) >= 1e-9 THEN corr(quality, modern) END AS with_5g
    FROM observations GROUP BY prestadora, indicador
)
SELECT prestadora, indicador, cities, if(abs(with_size) < 1e-9, 0, with_size) AS corr_size,
       if(abs(with_5g) < 1e-9, 0, with_5g) AS corr_5g
FROM measured
