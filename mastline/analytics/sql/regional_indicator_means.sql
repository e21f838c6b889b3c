WITH observations AS (
    SELECT cod_uf, cod_ibge, mesdatper, prestadora, numero_medidas AS weight, 'IND' || unnest(range(1, 9)) AS indicador,
           unnest([ind1, ind2, ind3, ind4, ind5, ind6, ind7, ind8]) AS valor
    FROM indicator_mart WHERE validade_estatistica = 1
),
at_levels AS (
    SELECT 'state' AS level, * FROM observations UNION ALL SELECT 'nation', * REPLACE (NULL AS cod_uf) FROM observations
)
SELECT level, cod_uf, mesdatper, prestadora, indicador, count(DISTINCT cod_ibge) AS cities,
       sum(weight)::BIGINT AS total_weight, sum(valor * weight) / sum(weight) AS weighted_mean, avg(valor) AS plain_mean
FROM at_levels WHERE isfinite(valor) GROUP BY ALL
