WITH memberships AS (
    SELECT coalesce(district, 'UNKNOWN') AS district, vehicle_count, speed,
           time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (${valid_messages}) LEFT JOIN sensor_sites USING (sensor_id)
)
SELECT district, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS readings,
       count(*) FILTER (speed < 10) AS alerts, avg(vehicle_count) AS avg_vehicles,
       avg(speed)::DOUBLE AS avg_speed,
       greatest(0, 70 - avg_speed) + least(30, 0.15 * avg_vehicles) AS congestion_index
FROM memberships GROUP BY district, window_start
