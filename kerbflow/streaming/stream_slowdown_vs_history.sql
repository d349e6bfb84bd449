WITH history AS (
    SELECT sensor_id, hour(event_time) AS hour_of_day, count(*) AS n, sum(avg_speed) AS total
    FROM traffic_raw GROUP BY ALL
)
SELECT msg_partition, msg_offset, sensor_id, event_time, avg_speed, total::DOUBLE / n AS usual_speed
FROM (SELECT *, hour(event_time) AS hour_of_day FROM (${valid_messages}))
JOIN history USING (sensor_id, hour_of_day)
WHERE 2 * n * speed < total
