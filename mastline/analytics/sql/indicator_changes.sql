SELECT own.mesdatper, codigo_ibge, prestadora, indicador, own.valor,
       max(own.valor - other.valor) FILTER (other.t = own.t - 1) AS change_1m,
       max(own.valor - other.valor) FILTER (other.t = own.t - 12) AS change_12m,
       avg(other.valor) FILTER (other.t >= own.t - 2) AS mean_3m,
       (count(*) FILTER (other.t >= own.t - 2))::INT AS months_3m
FROM timed_readings AS own JOIN timed_readings AS other USING (codigo_ibge, prestadora, indicador)
WHERE own.t - other.t IN (0, 1, 2, 12)
GROUP BY ALL
