SELECT mesdatper, codigo_ibge, prestadora, indicador, max(valor) AS valor, max(medidas) AS medidas
FROM usable_indicators GROUP BY ALL
