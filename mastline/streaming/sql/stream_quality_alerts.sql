SELECT update_id, newer.mesdatper, codigo_ibge, prestadora, indicador, newer.valor,
       min(past.valor) AS previous_low, count(*)::INT AS history_months
FROM usable_updates AS newer JOIN indicator_readings AS past USING (codigo_ibge, prestadora, indicador)
WHERE newer.medidas >= 109 AND past.mesdatper >= newer.mesdatper - 100 AND past.mesdatper < newer.mesdatper
GROUP BY update_id, newer.mesdatper, codigo_ibge, prestadora, indicador, newer.valor
HAVING history_months >= 6 AND newer.valor < previous_low
