WITH launches AS (
    SELECT codigo_ibge, prestadora, min(try_strptime(data_licenciamento, '%d/%m/%Y')) AS launched
    FROM staged_stations
    WHERE geracao = '5G'
    GROUP BY ALL
),
sides AS (
    SELECT codigo_ibge, prestadora, indicador, list(valor) FILTER (months BETWEEN -6 AND -1) AS earlier,
           list(valor) FILTER (months BETWEEN 1 AND 6) AS later
    FROM (
        SELECT *, date_diff('month', launched, make_date(mesdatper // 100, mesdatper % 100, 1)) AS months
        FROM indicator_readings JOIN launches USING (codigo_ibge, prestadora)
    )
    GROUP BY ALL
)
SELECT prestadora, indicador, count(*) AS cities, avg(list_avg(earlier)) AS mean_before,
       avg(list_avg(later)) AS mean_after,
       stddev_samp(list_avg(later) - list_avg(earlier)) / sqrt(count(*)) AS standard_error
FROM sides
WHERE len(earlier) >= 3 AND len(later) >= 3
GROUP BY ALL
