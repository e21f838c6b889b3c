SELECT CASE grouping(cod_uf, cod_ibge) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'nation' END AS level,
       cod_uf, cod_ibge, coalesce(geracao, 'ALL') AS geracao,
       count(DISTINCT row(prestadora, numero_estacao)) AS stations, count(DISTINCT prestadora) AS carriers
FROM countable_licences JOIN distinct_cities ON codigo_ibge = cod_ibge
GROUP BY ROLLUP (cod_uf, cod_ibge), ROLLUP (geracao)
HAVING count(*) > 0
