WITH present AS (
    SELECT DISTINCT edition_date AS listed, upper(trim(empresa_estacao)) AS prestadora, upper(trim(geracao)) AS geracao,
           numero_estacao
    FROM station_editions
    WHERE empresa_estacao IS NOT NULL AND numero_estacao IS NOT NULL
        AND upper(trim(geracao)) IN ('2G', '3G', '4G', '5G')
),
states AS (
    SELECT edition_date, prestadora, geracao, numero_estacao,
           bool_or(listed = edition_date)::INT AS is_on, bool_or(listed = previous_date)::INT AS was_on
    FROM present CROSS JOIN edition_calendar GROUP BY ALL
)
SELECT edition_date, prestadora, geracao, sum(is_on)::BIGINT AS stations,
       sum(is_on * (1 - was_on))::BIGINT AS opened, sum(was_on * (1 - is_on))::BIGINT AS closed
FROM states GROUP BY ALL
