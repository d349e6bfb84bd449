-- Each sensor's scored 5-minute windows of stored readings.
WITH totals AS (
    SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS n,
           sum(vehicle_count) AS vehicles, sum(avg_speed) AS speed
    FROM traffic_raw GROUP BY ALL
)
SELECT *, vehicles / n AS mean_vehicles, (100 * speed)::HUGEINT / (100 * n) AS mean_speed
FROM (${scored_totals})
