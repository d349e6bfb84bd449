WITH totals AS (
    SELECT sensor_id, junction_name, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           count(*) AS n, sum(vehicle_count) AS vehicles, sum(avg_speed) AS speed
    FROM traffic_raw GROUP BY ALL
)
SELECT * FROM (${window_rows})
