SELECT uf, cod_uf, cn AS cod_area, cod_ibge, municipio AS cidade,
       -- Municipality codes of the 26 state capitals and the federal capital.
       if(cod_ibge IN (1100205, 1200401, 1302603, 1400100, 1501402, 1600303, 1721000, 2111300, 2211001,
                       2304400, 2408102, 2507507, 2611606, 2704302, 2800308, 2927408, 3106200, 3205309,
                       3304557, 3550308, 4106902, 4205407, 4314902, 5002704, 5103403, 5208707, 5300108),
          'SIM', 'NÃO') AS capital,
       prestadora,
       CASE WHEN bool_or(geracao = '2G') THEN count(DISTINCT numero_estacao) FILTER (geracao = '2G') END AS tcn_2g,
       CASE WHEN bool_or(geracao = '3G') THEN count(DISTINCT numero_estacao) FILTER (geracao = '3G') END AS tcn_3g,
       CASE WHEN bool_or(geracao = '4G') THEN count(DISTINCT numero_estacao) FILTER (geracao = '4G') END AS tcn_4g,
       CASE WHEN bool_or(geracao = '5G') THEN count(DISTINCT numero_estacao) FILTER (geracao = '5G') END AS tcn_5g
FROM places JOIN staged_stations ON codigo_ibge = cod_ibge
GROUP BY uf, cod_uf, cn, cod_ibge, municipio, prestadora
HAVING count(geracao) > 0
