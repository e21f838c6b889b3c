WITH months AS (
    SELECT mesdatper, codigo_ibge, make_date(mesdatper // 100, mesdatper % 100, 1) AS first_day, count(*) AS readings
    FROM indicator_readings GROUP BY ALL
)
SELECT mesdatper, codigo_ibge, readings, past.cn AS cn_then, present.cn AS cn_now,
       past.cn IS DISTINCT FROM present.cn AS differs
FROM months
ASOF LEFT JOIN area_code_assignments AS past ON codigo_ibge = past.cod_ibge AND first_day >= valid_from
LEFT JOIN staged_area_codes AS present ON codigo_ibge = present.cod_ibge
