WITH expected AS (
    SELECT codigo_ibge, prestadora, unnest(generate_series(min(t), (SELECT max(t) FROM timed_readings))) AS t
    FROM timed_readings GROUP BY codigo_ibge, prestadora
),
missed AS (
    SELECT *, t // 12 * 100 + t % 12 + 1 AS period,
           t - row_number() OVER (PARTITION BY codigo_ibge, prestadora ORDER BY t) AS run
    FROM expected ANTI JOIN timed_readings USING (codigo_ibge, prestadora, t)
)
SELECT codigo_ibge, prestadora, min(period)::INT AS gap_start, max(period)::INT AS gap_end, count(*)::INT AS months,
       max(t) = (SELECT max(t) FROM timed_readings) AS still_open
FROM missed GROUP BY codigo_ibge, prestadora, run
