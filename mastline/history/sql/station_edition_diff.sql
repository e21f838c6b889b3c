WITH earlier AS (
    SELECT next_date AS edition_date, numero_estacao, prestadora, codigo_ibge, geracoes
    FROM edition_entries JOIN edition_calendar USING (edition_date) WHERE next_date IS NOT NULL
),
later AS (SELECT * FROM edition_entries JOIN edition_calendar USING (edition_date) WHERE previous_date IS NOT NULL)
SELECT edition_date, numero_estacao,
       CASE WHEN earlier.geracoes IS NULL THEN 'added' WHEN later.geracoes IS NULL THEN 'removed'
           ELSE 'changed' END AS change,
       earlier.prestadora AS old_prestadora, later.prestadora AS new_prestadora,
       earlier.codigo_ibge AS old_codigo_ibge, later.codigo_ibge AS new_codigo_ibge,
       earlier.geracoes AS old_geracoes, later.geracoes AS new_geracoes
FROM earlier FULL JOIN later USING (edition_date, numero_estacao)
WHERE old_prestadora IS DISTINCT FROM new_prestadora OR old_codigo_ibge IS DISTINCT FROM new_codigo_ibge
   OR old_geracoes IS DISTINCT FROM new_geracoes
