WITH dated AS (
    SELECT *, date_trunc('month', try_strptime(data_licenciamento, '%d/%m/%Y'))::DATE AS licensed
    FROM countable_licences WHERE licensed IS NOT NULL
),
months AS (
    SELECT prestadora, geracao,
           unnest(generate_series(min(licensed), max(licensed), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated GROUP BY prestadora, geracao
),
starts AS (
    SELECT prestadora, geracao, min(licensed) AS month_start, 'station' AS kind
    FROM dated GROUP BY prestadora, geracao, numero_estacao
    UNION ALL
    SELECT prestadora, geracao, min(licensed), 'city'
    FROM dated WHERE codigo_ibge IS NOT NULL GROUP BY prestadora, geracao, codigo_ibge
),
news AS (
    SELECT prestadora, geracao, month_start,
           count(*) FILTER (kind = 'station') AS new_stations, count(*) FILTER (kind = 'city') AS new_cities
    FROM months LEFT JOIN starts USING (prestadora, geracao, month_start) GROUP BY ALL
)
SELECT prestadora, geracao, month_start, new_stations, (sum(new_stations) OVER so_far)::BIGINT AS total_stations,
       new_cities, (sum(new_cities) OVER so_far)::BIGINT AS total_cities
FROM news WINDOW so_far AS (PARTITION BY prestadora, geracao ORDER BY month_start)
