WITH congested AS (
    SELECT *, lag(window_start) OVER (PARTITION BY sensor_id ORDER BY window_start)
                  IS DISTINCT FROM window_start - INTERVAL 5 MINUTE AS opens
    FROM (${sensor_windows}) WHERE rounded_index >= 50
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY sensor_id ORDER BY window_start) AS episode
    FROM congested
)
SELECT sensor_id, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 5 MINUTE AS episode_end, count(*)::INTEGER AS window_count,
       max(rounded_index)::DOUBLE AS peak_index,
       first(window_start ORDER BY rounded_index DESC, window_start) AS peak_start,
       sum(vehicles)::BIGINT AS total_vehicles
FROM numbered GROUP BY sensor_id, episode
