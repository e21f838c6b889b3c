WITH stations AS (
    SELECT prestadora, numero_estacao, min(codigo_ibge) AS codigo_ibge,
           coalesce(string_agg(DISTINCT geracao, '+' ORDER BY geracao) FILTER (geracao IN ('2G', '3G', '4G', '5G')),
               '') AS geracoes,
           min(try_strptime(data_licenciamento, '%d/%m/%Y'))::DATE AS first_licensed,
           count(DISTINCT freq_tx_mhz) AS frequencies,
           min([latitude, longitude]) FILTER (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                                              AND NOT (latitude = 0 AND longitude = 0)) AS spot
    FROM staged_stations WHERE prestadora IS NOT NULL AND numero_estacao IS NOT NULL
    GROUP BY prestadora, numero_estacao
)
SELECT * EXCLUDE (spot), spot[1] AS latitude, spot[2] AS longitude FROM stations
