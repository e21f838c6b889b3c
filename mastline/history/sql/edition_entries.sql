-- One entry per edition and station number.
SELECT edition_date, numero_estacao, min(upper(trim(empresa_estacao))) AS prestadora, min(codigo_ibge) AS codigo_ibge,
       ifnull(string_agg(DISTINCT label, '+' ORDER BY label) FILTER (label IN ('2G', '3G', '4G', '5G')), '') AS geracoes
FROM (SELECT *, upper(trim(geracao)) AS label FROM station_editions WHERE numero_estacao IS NOT NULL)
GROUP BY edition_date, numero_estacao
