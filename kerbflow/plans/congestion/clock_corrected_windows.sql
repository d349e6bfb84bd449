WITH offsets AS (
    SELECT sensor_id,
           trunc(list_sort(list(epoch_us(event_time) - epoch_us(broker_time)))[(count(*) + 1) // 2]
                 / 1000000)::BIGINT AS seconds
    FROM (${valid_messages}) GROUP BY sensor_id HAVING count(*) >= 3
),
totals AS (
    SELECT sensor_id, junction_name, coalesce(seconds, 0) AS clock_offset_seconds,
           time_bucket(INTERVAL 5 MINUTE, event_time - to_seconds(coalesce(seconds, 0)))
               AS window_start,
           count(*) AS n, sum(vehicle_count) AS vehicles, sum(avg_speed) AS speed
    FROM traffic_raw LEFT JOIN offsets USING (sensor_id) GROUP BY ALL
)
SELECT sensor_id, junction_name, window_start, window_end, clock_offset_seconds, n AS readings,
       avg_vehicle_count, avg_speed, congestion_index, congestion_level
FROM (${window_rows}) JOIN totals USING (sensor_id, junction_name, window_start)
