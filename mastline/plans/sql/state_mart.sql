SELECT uf, cod_uf, cn AS cod_area, prestadora,
       CASE WHEN bool_or(geracao = '2G') THEN count(DISTINCT numero_estacao) FILTER (geracao = '2G') END AS tcn_2g,
       CASE WHEN bool_or(geracao = '3G') THEN count(DISTINCT numero_estacao) FILTER (geracao = '3G') END AS tcn_3g,
       CASE WHEN bool_or(geracao = '4G') THEN count(DISTINCT numero_estacao) FILTER (geracao = '4G') END AS tcn_4g,
       CASE WHEN bool_or(geracao = '5G') THEN count(DISTINCT numero_estacao) FILTER (geracao = '5G') END AS tcn_5g
FROM places JOIN staged_stations ON codigo_ibge = cod_ibge
GROUP BY uf, cod_uf, cn, prestadora
HAVING count(geracao) > 0
