-- The raw indicator rows that count towards a reading.
SELECT ano * 100 + mes AS mesdatper, codigo_ibge, upper(trim(prestadora)) AS prestadora,
       upper(trim(indicador)) AS indicador, TRY_CAST(translate(resultado, ',', '.') AS DOUBLE) AS valor,
       TRY_CAST(numero_de_medidas AS INT) AS medidas
FROM indicadores_rqual
WHERE servico = 'Telefonia Móvel' AND tipo = 'Indicador IQS' AND ano BETWEEN 1000 AND 9999 AND mes BETWEEN 1 AND 12
  AND codigo_ibge IS NOT NULL AND prestadora IS NOT NULL AND upper(trim(indicador)) SIMILAR TO 'IND[1-8]'
  AND isfinite(valor)
