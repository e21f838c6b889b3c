WITH changes AS (
    SELECT mesdatper, prestadora, newer.valor - base.valor AS change
    FROM winning_updates AS newer
    LEFT JOIN indicator_readings AS base USING (mesdatper, codigo_ibge, prestadora, indicador)
)
SELECT mesdatper, prestadora, count(*) - count(change) AS inserted, count(*) FILTER (change > 0) AS raised,
       count(*) FILTER (change < 0) AS lowered, count(*) FILTER (change = 0) AS unchanged,
       avg(abs(nullif(change, 0))) AS mean_abs_change, max(abs(nullif(change, 0))) AS max_abs_change
FROM changes GROUP BY ALL
