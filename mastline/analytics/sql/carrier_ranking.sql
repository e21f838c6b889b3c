SELECT mesdatper, codigo_ibge, own.prestadora, indicador, own.valor, count(*)::INT AS carriers,
       (1 + count(*) FILTER (other.valor > own.valor))::INT AS quality_rank,
       max(other.valor - own.valor) AS gap_to_best,
       avg(other.valor) FILTER (other.prestadora <> own.prestadora) AS rivals_mean
FROM indicator_readings AS own JOIN indicator_readings AS other USING (mesdatper, codigo_ibge, indicador)
GROUP BY ALL
