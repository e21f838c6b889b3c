WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY cod_ibge ORDER BY valid_from)
            - row_number() OVER (PARTITION BY cod_ibge, cn ORDER BY valid_from) AS run
    FROM area_code_assignments
),
spans AS (SELECT cod_ibge, cn, min(valid_from) AS valid_from FROM runs GROUP BY cod_ibge, cn, run)
SELECT cod_ibge, (row_number() OVER in_order)::INT AS version, cn, valid_from,
       lead(valid_from) OVER in_order - 1 AS valid_to
FROM spans WINDOW in_order AS (PARTITION BY cod_ibge ORDER BY valid_from)
