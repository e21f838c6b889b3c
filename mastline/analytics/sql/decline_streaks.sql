WITH drops AS (
    SELECT codigo_ibge, prestadora, indicador, earlier.mesdatper AS from_period, later.mesdatper AS to_period,
           earlier.valor AS from_value, later.valor AS to_value,
           later.t - row_number() OVER (PARTITION BY codigo_ibge, prestadora, indicador ORDER BY later.t) AS run
    FROM timed_readings AS earlier JOIN timed_readings AS later USING (codigo_ibge, prestadora, indicador)
    WHERE later.t = earlier.t + 1 AND later.valor < earlier.valor
)
SELECT codigo_ibge, prestadora, indicador, min(from_period) AS start_period, max(to_period) AS end_period,
       count(*)::INT AS falls, arg_min(from_value, from_period) AS start_value,
       arg_max(to_value, to_period) AS end_value
FROM drops GROUP BY codigo_ibge, prestadora, indicador, run HAVING count(*) >= 3
