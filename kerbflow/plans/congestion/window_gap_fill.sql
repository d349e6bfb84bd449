WITH observed AS (
    SELECT *, lead(mean_vehicles) OVER in_time AS next_vehicles,
           lead(mean_speed) OVER in_time AS next_speed,
           date_diff('minute', window_start, lead(window_start) OVER in_time) AS gap
    FROM (${sensor_windows}) WINDOW in_time AS (PARTITION BY sensor_id ORDER BY window_start)
)
SELECT sensor_id, window_start, mean_vehicles AS avg_vehicles, mean_speed AS avg_speed, false AS filled
FROM observed
UNION ALL
SELECT sensor_id, window_start + to_minutes(passed),
       (mean_vehicles * (gap - passed) + next_vehicles * passed) / gap,
       (mean_speed * (gap - passed) + next_speed * passed) / gap, true
FROM (SELECT *, unnest(range(5, gap, 5)) AS passed FROM observed WHERE gap <= 30)
