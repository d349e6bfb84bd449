WITH windows AS (${sensor_windows}),
roads AS (SELECT DISTINCT from_sensor, to_sensor FROM road_links WHERE from_sensor <> to_sensor),
expected AS MATERIALIZED (
    SELECT from_sensor, to_sensor, lag_minutes, mean_speed AS ahead,
           window_start + to_minutes(lag_minutes) AS later
    FROM (SELECT *, unnest([0, 5, 10, 15]) AS lag_minutes FROM roads)
    JOIN windows ON sensor_id = to_sensor
)
SELECT from_sensor, to_sensor, lag_minutes, count(*) AS pairs,
       CASE WHEN min(ahead) < max(ahead) AND min(mean_speed) < max(mean_speed)
           THEN corr(ahead, mean_speed) END AS correlation
FROM expected JOIN windows ON sensor_id = from_sensor AND window_start = later
GROUP BY ALL HAVING count(*) >= 10
