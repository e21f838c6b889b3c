-- The staged licence rows that belong to a station and have a known generation.
SELECT * FROM staged_stations
WHERE prestadora IS NOT NULL AND numero_estacao IS NOT NULL AND geracao IN ('2G', '3G', '4G', '5G')
