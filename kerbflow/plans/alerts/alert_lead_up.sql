SELECT a.id, a.sensor_id, a.alert_time, count(r.id) AS readings_before,
       avg(r.vehicle_count) AS avg_vehicles_before, avg(r.avg_speed)::DOUBLE AS avg_speed_before
FROM critical_traffic AS a
LEFT JOIN (
    -- Matching on the hour as well only saves time.
    SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) + to_hours(unnest([0, 1])) AS alert_hour
    FROM traffic_raw
) AS r ON r.sensor_id = a.sensor_id AND r.alert_hour = time_bucket(INTERVAL 1 HOUR, a.alert_time)
    AND r.event_time >= a.alert_time - INTERVAL 15 MINUTE AND r.event_time < a.alert_time
GROUP BY ALL
