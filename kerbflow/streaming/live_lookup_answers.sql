-- What the lookups on a live job's tables answer, less the ids, whose values are open.
WITH answers (lookup, wanted, sensor_id, junction_name, row_time, vehicles, avg_speed, congestion_index) AS (
    SELECT 'readings', 20, sensor_id, junction_name, event_time, vehicle_count::DECIMAL(12, 2),
           avg_speed, NULL
    FROM (${stream_raw_readings})
    UNION ALL
    SELECT 'windows', 10, sensor_id, junction_name, window_start, avg_vehicle_count, avg_speed,
           congestion_index
    FROM (${stream_congestion_windows})
    UNION ALL
    SELECT 'alerts', NULL, sensor_id, junction_name, alert_time, vehicle_count, avg_speed,
           congestion_index
    FROM (${stream_critical_alerts}) WHERE alert_time::DATE = DATE '2025-03-21'
)
SELECT lookup,
       row_number() OVER (PARTITION BY lookup ORDER BY row_time DESC, sensor_id, junction_name,
                          vehicles, avg_speed, congestion_index) AS place,
       * EXCLUDE (lookup, wanted)
FROM answers QUALIFY wanted IS NULL OR place <= wanted
