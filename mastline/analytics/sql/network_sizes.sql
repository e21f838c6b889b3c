-- Distinct stations per municipality and carrier.
SELECT codigo_ibge, prestadora, count(DISTINCT numero_estacao) AS stations,
       count(DISTINCT numero_estacao) FILTER (geracao = '5G') AS stations_5g
FROM countable_licences WHERE codigo_ibge IS NOT NULL GROUP BY ALL
