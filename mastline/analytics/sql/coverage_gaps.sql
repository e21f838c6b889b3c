SELECT cod_ibge, cidade, cod_uf,
       count(DISTINCT row(prestadora, numero_estacao)) FILTER (geracao IS NOT NULL) AS stations,
       count(DISTINCT prestadora) AS carriers,
       count(DISTINCT prestadora) FILTER (geracao = '4G') AS carriers_4g,
       count(DISTINCT prestadora) FILTER (geracao = '5G') AS carriers_5g,
       max(geracao) AS best_generation,
       CASE WHEN max(geracao) IS NULL THEN 'no_station' WHEN max(geracao) < '4G' THEN 'legacy_only'
            WHEN max(geracao) = '4G' THEN 'no_5g' ELSE 'none' END AS gap
FROM distinct_cities LEFT JOIN countable_licences ON codigo_ibge = cod_ibge
GROUP BY cod_ibge, cidade, cod_uf
