SELECT prestadora, sum(tcn_2g)::BIGINT AS tcn_2g, sum(tcn_3g)::BIGINT AS tcn_3g,
       sum(tcn_4g)::BIGINT AS tcn_4g, sum(tcn_5g)::BIGINT AS tcn_5g
FROM city_mart
GROUP BY prestadora
