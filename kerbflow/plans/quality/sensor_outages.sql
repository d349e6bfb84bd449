WITH pauses AS (
    SELECT sensor_id, event_time AS last_seen,
           lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS back_at,
           max(event_time) OVER () AS table_end
    FROM (SELECT DISTINCT sensor_id, event_time FROM traffic_raw)
)
SELECT sensor_id, last_seen, back_at,
       (epoch_us(coalesce(back_at, table_end)) - epoch_us(last_seen)) // 60000000 AS silent_minutes
FROM pauses WHERE coalesce(back_at, table_end) > last_seen + INTERVAL 60 MINUTE
