WITH licensed AS (
    SELECT cod_uf, prestadora, count(*) AS licence_rows
    FROM staged_stations JOIN distinct_cities ON codigo_ibge = cod_ibge GROUP BY ALL
),
built AS (
    SELECT cod_uf, prestadora, sum(tcn_4g)::BIGINT AS stations_4g, sum(tcn_5g)::BIGINT AS stations_5g
    FROM state_mart GROUP BY ALL
),
latest AS (
    SELECT DISTINCT ON (cod_uf, prestadora) cod_uf, prestadora, mesdatper AS latest_period, avg(ind4) AS mean_ind4
    FROM indicator_mart WHERE validade_estatistica = 1 AND ind4 IS NOT NULL
    GROUP BY cod_uf, prestadora, mesdatper ORDER BY mesdatper DESC
)
SELECT cod_uf, prestadora, licence_rows, stations_4g, stations_5g, latest_period, mean_ind4
FROM built JOIN licensed USING (cod_uf, prestadora) LEFT JOIN latest USING (cod_uf, prestadora)
