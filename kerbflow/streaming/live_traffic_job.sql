SELECT * EXCLUDE (alerts), alerts FROM (
    SELECT sensor_id, count(*) AS readings, sum(vehicle_count)::BIGINT AS total_vehicles,
           max(event_time) AS last_event_time, count(*) FILTER (speed < 10) AS alerts
    FROM (${valid_messages}) GROUP BY ALL
) JOIN (
    SELECT sensor_id, count(*) AS window_count,
           count(*) FILTER (congestion_level = 'CRITICAL') AS critical_windows
    FROM (${stream_congestion_windows}) GROUP BY ALL
) USING (sensor_id)
