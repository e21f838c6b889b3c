WITH sizes AS (
    SELECT codigo_ibge, geracao, prestadora, count(DISTINCT numero_estacao) AS stations
    FROM countable_licences WHERE codigo_ibge IS NOT NULL GROUP BY ALL
)
SELECT *, stations / sum(stations) OVER market AS share,
       rank() OVER (PARTITION BY codigo_ibge, geracao ORDER BY stations DESC)::INT AS share_rank,
       sum(stations * stations) OVER market / pow(sum(stations) OVER market, 2) AS hhi
FROM sizes WINDOW market AS (PARTITION BY codigo_ibge, geracao)
