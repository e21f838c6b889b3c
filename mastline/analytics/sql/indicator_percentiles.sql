SELECT mesdatper, prestadora, indicador, count(*) AS cities,
       quantile_cont(valor, 0.1) AS p10, quantile_cont(valor, 0.5) AS p50, quantile_cont(valor, 0.9) AS p90
FROM indicator_readings GROUP BY ALL
