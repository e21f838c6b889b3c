SELECT mesdatper, cod_uf, prestadora, count(*) AS mart_rows, sum(validade_estatistica)::BIGINT AS valid_rows,
       count(*) - count(numero_medidas) AS unknown_rows, avg(validade_estatistica) AS valid_share,
       coalesce(sum(109::BIGINT - numero_medidas) FILTER (numero_medidas < 109), 0)::BIGINT AS shortfall
FROM indicator_mart GROUP BY ALL
