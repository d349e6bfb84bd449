WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT sensor_id, event_time FROM (${valid_messages}) WHERE speed < 10
),
notified AS (
    SELECT sensor_id, min(event_time) AS notified_at FROM alerts GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, min(event_time) FROM notified JOIN alerts USING (sensor_id)
    WHERE event_time >= notified_at + INTERVAL 15 MINUTE GROUP BY sensor_id
)
SELECT n.sensor_id, notified_at, count(*) - 1 AS held_back
FROM alerts AS a ASOF JOIN notified AS n ON a.sensor_id = n.sensor_id AND event_time >= notified_at
GROUP BY ALL
