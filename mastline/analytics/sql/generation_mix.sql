SELECT prestadora, geracoes, count(*) AS stations, count(*) / sum(count(*)) OVER (PARTITION BY prestadora) AS share
FROM station_directory GROUP BY prestadora, geracoes
