SELECT mesdatper, codigo_ibge, prestadora, indicador, winner.update_id, winner.valor, winner.medidas,
       count(*) AS versions
FROM winning_updates AS winner JOIN usable_updates USING (mesdatper, codigo_ibge, prestadora, indicador)
GROUP BY ALL
