WITH paused AS (
    SELECT *, published_at > lag(published_at) OVER (PARTITION BY prestadora
        ORDER BY published_at) + INTERVAL 30 MINUTE AS is_new
    FROM usable_updates
),
numbered AS (SELECT *,
    count(*) FILTER (is_new) OVER (PARTITION BY prestadora ORDER BY published_at) AS burst FROM paused)
SELECT prestadora, min(published_at) AS first_published, max(published_at) AS last_published, count(*) AS updates,
       min(mesdatper) AS oldest_period, max(mesdatper) AS newest_period
FROM numbered GROUP BY prestadora, burst
