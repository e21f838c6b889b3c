WITH usual AS (
    SELECT codigo_ibge, prestadora, indicador, median(valor) AS series_median, mad(valor) AS spread
    FROM indicator_readings GROUP BY ALL HAVING count(*) >= 12 AND spread >= 1e-9
)
SELECT mesdatper, codigo_ibge, prestadora, indicador, valor, series_median,
       0.6745::DOUBLE * (valor - series_median) / spread AS score
FROM indicator_readings JOIN usual USING (codigo_ibge, prestadora, indicador)
WHERE abs(score) > 3.5
