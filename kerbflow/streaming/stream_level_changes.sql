WITH valid AS (${valid_messages}),
totals AS (
    SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS n,
           sum(vehicle_count) AS vehicles, sum(speed) AS speed
    FROM valid GROUP BY ALL
)
SELECT sensor_id, window_start,
       lag(level) OVER (PARTITION BY sensor_id ORDER BY window_start) AS previous_level,
       level AS congestion_level, rounded_index::DOUBLE AS congestion_index
FROM (${scored_totals})
WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(event_time) FROM valid)
QUALIFY previous_level IS DISTINCT FROM level
