WITH deliveries AS (
    SELECT DISTINCT update_id, published_at, epoch_us(received_at) - epoch_us(published_at) AS delay_us,
           update_id IN (SELECT update_id FROM usable_updates) AS usable
    FROM indicator_updates
)
SELECT published_at::DATE AS publish_date, hour(published_at)::INT AS publish_hour, count(*) AS updates,
       count(*) FILTER (NOT usable) AS unusable, count(*) FILTER (delay_us > 3600000000) AS late,
       max(delay_us) AS max_delay_us
FROM deliveries GROUP BY ALL
