WITH cells AS (
    SELECT 'estacoes_smp' AS table_name, *
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR} AS "\0" FROM estacoes_smp) ON COLUMNS(*))
    UNION ALL SELECT 'indicadores_rqual', *
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR} AS "\0" FROM indicadores_rqual) ON COLUMNS(*))
    UNION ALL SELECT 'ibge_municipios', *
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR} AS "\0" FROM ibge_municipios) ON COLUMNS(*))
    UNION ALL SELECT 'areas_locais', *
    FROM (UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR} AS "\0" FROM areas_locais) ON COLUMNS(*))
),
declared AS (
    SELECT 'estacoes_smp' AS table_name, column_name AS name, column_type AS kind FROM (DESCRIBE estacoes_smp)
    UNION ALL SELECT 'indicadores_rqual' AS table_name, column_name AS name, column_type AS kind
    FROM (DESCRIBE indicadores_rqual)
    UNION ALL SELECT 'ibge_municipios' AS table_name, column_name AS name, column_type AS kind
    FROM (DESCRIBE ibge_municipios)
    UNION ALL SELECT 'areas_locais' AS table_name, column_name AS name, column_type AS kind FROM (DESCRIBE areas_locais)
)
SELECT table_name, name AS column_name, count(value) AS row_count, count(value) - count(value.text) AS null_count,
       count(DISTINCT if(kind = 'DOUBLE', regexp_replace(value.text, '^-(0\.0|nan)$', '\1'),
           value.text)) AS distinct_count,
       if(kind = 'VARCHAR', count(*) FILTER (regexp_matches(value.text, '^\p{Zs}|\p{Zs}$')), NULL) AS padded_count,
       if(kind = 'VARCHAR', max(length(value.text)), NULL)::INT AS max_length
FROM declared LEFT JOIN cells USING (table_name, name) GROUP BY table_name, name, kind
