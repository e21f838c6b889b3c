WITH found AS (
    SELECT prestadora, numero_estacao, count(*) FILTER (other_prestadora <> prestadora) AS rivals,
           min({mm: round(metres * 1000), carrier: other_prestadora, number: other_numero, metres: metres})
               FILTER (other_prestadora <> prestadora) AS best
    FROM stations_within_a_kilometre GROUP BY ALL
)
SELECT prestadora, numero_estacao, rivals, best.carrier AS rival_prestadora, best.number AS rival_numero,
       best.metres AS distance_m
FROM found
