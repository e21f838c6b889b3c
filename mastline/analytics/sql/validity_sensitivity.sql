WITH tried AS (
    SELECT prestadora, cod_ibge, coalesce(numero_medidas >= min_measurements, false) AS is_valid, min_measurements
    FROM (SELECT *, unnest([30, 60, 109, 200, 400]) AS min_measurements FROM indicator_mart)
)
SELECT prestadora, min_measurements, count(*) FILTER (is_valid) AS valid_rows, avg(is_valid::INT) AS valid_share,
       count(DISTINCT cod_ibge) FILTER (is_valid) AS cities_ever_valid,
       count(DISTINCT cod_ibge) - count(DISTINCT cod_ibge) FILTER (NOT is_valid) AS cities_always_valid
FROM tried
GROUP BY ALL
