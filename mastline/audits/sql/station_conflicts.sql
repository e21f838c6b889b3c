SELECT numero_estacao, count(DISTINCT codigo_ibge) AS code_count, count(DISTINCT prestadora) AS carrier_count,
       ifnull(list_aggregate(list_sort(list_distinct(list(codigo_ibge))), 'string_agg', '|'), '') AS codes,
       ifnull(string_agg(DISTINCT prestadora, '|' ORDER BY prestadora), '') AS carriers
FROM staged_stations WHERE numero_estacao IS NOT NULL
GROUP BY numero_estacao HAVING code_count > 1 OR carrier_count > 1
