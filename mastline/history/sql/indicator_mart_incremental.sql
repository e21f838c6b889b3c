WITH per_indicator AS (
    SELECT ano::INT AS ano, mes::INT AS mes, upper(trim(prestadora)) AS prestadora, codigo_ibge::BIGINT AS codigo_ibge,
           trim(uf) AS uf, trim(municipio) AS municipio, upper(trim(indicador)) AS label,
           max(TRY_CAST(translate(resultado, ',', '.') AS DOUBLE)) AS best,
           max(TRY_CAST(numero_de_medidas AS INT)) AS medidas,
           max(TRY_CAST(numero_de_coletores AS INT)) AS coletores
    FROM (FROM indicadores_rqual UNION ALL BY NAME FROM indicator_updates)
    WHERE servico = 'Telefonia Móvel' AND tipo = 'Indicador IQS'
    GROUP BY ALL
),
restaged AS (
    SELECT TRY_CAST(coalesce(ano::VARCHAR, '') || coalesce(printf('%02d', mes)[:2], '') AS INT) AS mesdatper,
           ano, mes, 'SMP' AS servico, prestadora, codigo_ibge, uf, municipio,
           any_value(best) FILTER (label = 'IND1') AS ind1, any_value(best) FILTER (label = 'IND2') AS ind2,
           any_value(best) FILTER (label = 'IND3') AS ind3, any_value(best) FILTER (label = 'IND4') AS ind4,
           any_value(best) FILTER (label = 'IND5') AS ind5, any_value(best) FILTER (label = 'IND6') AS ind6,
           any_value(best) FILTER (label = 'IND7') AS ind7, any_value(best) FILTER (label = 'IND8') AS ind8,
           min(medidas) FILTER (label SIMILAR TO 'IND[4-7]') AS numero_medidas,
           min(coletores) FILTER (label SIMILAR TO 'IND[4-7]') AS numero_coletores,
           coalesce(bool_and(medidas >= 109) FILTER (label SIMILAR TO 'IND[4-7]'), false)::INT AS validade_estatistica
    FROM per_indicator
    GROUP BY ano, mes, prestadora, codigo_ibge, uf, municipio
)
SELECT mesdatper, ano, mes, servico, prestadora, cn, cod_ibge, places.uf, cod_uf, places.municipio AS cidade,
       ind1, ind2, ind3, ind4, ind5, ind6, ind7, ind8, numero_medidas, numero_coletores, validade_estatistica
FROM places JOIN restaged ON codigo_ibge = cod_ibge AND mesdatper >= 202407
