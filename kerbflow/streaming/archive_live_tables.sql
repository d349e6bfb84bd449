WITH stored AS (
    SELECT event_time::DATE AS archive_date, sensor_id, count(*) AS readings,
           sum(vehicle_count)::BIGINT AS total_vehicles,
           sum(round(speed, 2))::DECIMAL(18, 2) AS speed_sum, max(event_time) AS last_event_time,
           count(*) FILTER (speed < 10) AS alerts
    FROM (${valid_messages}) GROUP BY ALL
),
windows AS (
    SELECT window_start::DATE AS archive_date, sensor_id, count(*) AS window_count,
           count(*) FILTER (congestion_level = 'CRITICAL') AS critical_windows
    FROM (${stream_congestion_windows}) GROUP BY ALL
)
SELECT * EXCLUDE (alerts), alerts FROM stored JOIN windows USING (archive_date, sensor_id)
