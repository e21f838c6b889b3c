WITH sizes AS (
    SELECT prestadora, geracao, cod_ibge, cidade, count(DISTINCT numero_estacao) AS stations
    FROM countable_licences JOIN distinct_cities ON codigo_ibge = cod_ibge GROUP BY ALL
)
SELECT prestadora, geracao,
       row_number() OVER (PARTITION BY prestadora, geracao ORDER BY stations DESC, cod_ibge)::INT AS place,
       cod_ibge, cidade, stations, stations / sum(stations) OVER (PARTITION BY prestadora, geracao) AS share
FROM sizes QUALIFY place <= 10
