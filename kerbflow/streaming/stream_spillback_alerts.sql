WITH counts AS (
    SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS alerts
    FROM (${valid_messages}) WHERE speed < 10 GROUP BY ALL
)
SELECT DISTINCT from_sensor, to_sensor, behind.window_start, behind.alerts AS from_alerts,
       ahead.alerts AS to_alerts
FROM road_links
JOIN counts AS behind ON behind.sensor_id = from_sensor
JOIN counts AS ahead ON ahead.sensor_id = to_sensor
    AND ahead.window_start + INTERVAL 5 MINUTE = behind.window_start
WHERE from_sensor <> to_sensor
