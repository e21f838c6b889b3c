SELECT codigo_ibge, prestadora, indicador, count(*) AS readings, min(mesdatper) AS first_period,
       max(mesdatper) AS last_period,
       if(abs(12 * regr_slope(valor, age)) < 1e-8, 0, 12 * regr_slope(valor, age)) AS slope_per_year,
       regr_intercept(valor, age) AS fitted_last
FROM (SELECT *, t - max(t) OVER (PARTITION BY codigo_ibge, prestadora, indicador) AS age FROM timed_readings)
GROUP BY codigo_ibge, prestadora, indicador HAVING count(*) >= 6
