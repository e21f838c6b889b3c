SELECT cod_uf, capital, prestadora, count(DISTINCT cod_ibge) AS cities,
       count(DISTINCT cod_ibge) FILTER (tcn_5g > 0) AS cities_5g,
       sum(ifnull(tcn_4g, 0))::BIGINT AS stations_4g, sum(ifnull(tcn_5g, 0))::BIGINT AS stations_5g,
       stations_5g / nullif(stations_4g, 0) AS ratio_5g_4g
FROM city_mart GROUP BY cod_uf, capital, prestadora
