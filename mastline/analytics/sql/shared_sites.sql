WITH RECURSIVE links AS MATERIALIZED (
    SELECT [prestadora, numero_estacao] AS a, [other_prestadora, other_numero] AS b
    FROM stations_within_a_kilometre WHERE metres <= 50
),
reached (origin, station) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN links ON station = a WHERE origin < b
),
members AS (SELECT station, min(origin) AS site FROM reached GROUP BY station)
SELECT station[1] AS prestadora, station[2] AS numero_estacao, site[1] AS site_prestadora, site[2] AS site_numero,
       count(*) OVER (PARTITION BY site) AS site_stations,
       count(DISTINCT station[1]) OVER (PARTITION BY site) AS site_carriers
FROM members
