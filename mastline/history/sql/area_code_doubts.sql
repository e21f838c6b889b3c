WITH assignments AS (
    SELECT co_municipio_ibge AS cod_ibge, cn, try_strptime(dt_inicio_vigencia_cn, '%d/%m/%Y') AS starts,
           try_strptime(dt_fim_vigencia_cn, '%d/%m/%Y') AS ends, upper(trim(vigente)) = 'SIM' AS in_force
    FROM areas_locais
    WHERE co_municipio_ibge IS NOT NULL
),
picked AS (
    SELECT DISTINCT ON (cod_ibge) * FROM assignments WHERE in_force
    ORDER BY starts DESC NULLS LAST, cn DESC NULLS LAST, ends NULLS FIRST
),
newest AS (SELECT DISTINCT ON (cod_ibge) * FROM assignments ORDER BY starts DESC NULLS LAST, cn DESC NULLS LAST),
doubts AS (
    SELECT DISTINCT cod_ibge, 'none_in_force' AS doubt FROM assignments ANTI JOIN picked USING (cod_ibge)
    UNION ALL
    SELECT cod_ibge, 'no_code' FROM picked WHERE cn IS NULL
    UNION ALL
    SELECT cod_ibge, 'several_in_force' FROM assignments WHERE in_force GROUP BY cod_ibge HAVING count(DISTINCT cn) > 1
    UNION ALL
    SELECT cod_ibge, 'has_end_date' FROM picked WHERE ends IS NOT NULL
    UNION ALL
    SELECT cod_ibge, 'superseded' FROM picked JOIN newest USING (cod_ibge)
    WHERE newest.starts > picked.starts AND newest.cn <> picked.cn
)
SELECT cod_ibge, cn, doubt FROM doubts LEFT JOIN staged_area_codes USING (cod_ibge)
