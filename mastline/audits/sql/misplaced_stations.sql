WITH centres AS (
    SELECT codigo_ibge, median(latitude) AS north, median(longitude) AS east
    FROM station_directory GROUP BY codigo_ibge HAVING count(latitude) >= 5
)
SELECT prestadora, numero_estacao, codigo_ibge, latitude, longitude,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(north - latitude) / 2), 2)
           + cos(radians(latitude)) * cos(radians(north)) * pow(sin(radians(east - longitude) / 2), 2)))) AS distance_m
FROM station_directory JOIN centres USING (codigo_ibge)
WHERE latitude IS NOT NULL AND distance_m > 100000
