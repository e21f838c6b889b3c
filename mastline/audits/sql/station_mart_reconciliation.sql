SELECT prestadora, geracao,
       count(DISTINCT row(numero_estacao, cod_ibge, municipio, cod_uf, uf))
           FILTER (numero_estacao IS NOT NULL) AS national_total,
       count(DISTINCT row(numero_estacao, cn, cod_uf, uf)) FILTER (numero_estacao IS NOT NULL) AS state_total,
       national_total AS city_total, count(DISTINCT numero_estacao) AS distinct_numbers,
       national_total - distinct_numbers AS overcount
FROM places JOIN staged_stations ON codigo_ibge = cod_ibge
WHERE geracao IN ('2G', '3G', '4G', '5G')
GROUP BY prestadora, geracao
