SELECT mesdatper, codigo_ibge, prestadora, indicador, ifnull(newer.valor, base.valor) AS valor,
       if(update_id IS NULL, base.medidas, newer.medidas) AS medidas, update_id,
       CASE WHEN update_id IS NULL THEN 'base' WHEN base.valor IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM indicator_readings AS base FULL JOIN winning_updates AS newer USING (mesdatper, codigo_ibge, prestadora, indicador)
