-- Every pair of stations at most 1,000 m apart, each station also with itself.
WITH placed AS (SELECT *, floor(latitude * 100)::INT AS belt FROM station_directory WHERE latitude IS NOT NULL),
probes AS (SELECT *, belt + unnest([-1, 0, 1]) AS probed FROM placed)
SELECT a.prestadora, a.numero_estacao, b.prestadora AS other_prestadora, b.numero_estacao AS other_numero,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS metres
FROM probes AS a JOIN placed AS b ON a.probed = b.belt
WHERE metres <= 1000
