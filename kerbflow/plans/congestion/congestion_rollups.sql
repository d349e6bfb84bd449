WITH totals AS (
    SELECT window_hours, sensor_id, junction_name,
           time_bucket(to_hours(window_hours), event_time) AS window_start, count(*) AS n,
           sum(vehicle_count) AS vehicles, sum(avg_speed) AS speed
    FROM (SELECT *, unnest([1, 6, 24]) AS window_hours FROM traffic_raw) GROUP BY ALL
)
SELECT window_hours, sensor_id, junction_name, window_start, n AS readings,
       vehicles / n AS avg_vehicle_count, speed::DOUBLE / n AS avg_speed,
       rounded_index::DOUBLE AS congestion_index, level AS congestion_level
FROM (${scored_totals})
