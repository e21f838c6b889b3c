WITH runs AS (
    SELECT *, ordinal - row_number() OVER (
        PARTITION BY numero_estacao, prestadora, codigo_ibge, geracoes ORDER BY ordinal
    ) AS run
    FROM edition_entries JOIN edition_calendar USING (edition_date)
)
SELECT numero_estacao, min(edition_date) AS valid_from,
       if(bool_or(next_date IS NULL), NULL, max(next_date)) AS valid_to,
       bool_or(next_date IS NULL) AS is_current, prestadora, codigo_ibge, geracoes
FROM runs GROUP BY numero_estacao, prestadora, codigo_ibge, geracoes, run
