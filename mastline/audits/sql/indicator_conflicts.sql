SELECT mesdatper, codigo_ibge, prestadora, indicador, count(*) AS row_count, count(DISTINCT valor) AS distinct_values,
       min(valor) AS lowest, max(valor) AS highest
FROM usable_indicators GROUP BY ALL HAVING distinct_values > 1
