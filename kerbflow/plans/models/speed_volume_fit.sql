WITH moments AS (
    SELECT sensor_id, count(*) AS readings, avg(x) AS mean_x, avg(y) AS mean_y,
           (count(*) * sum(x * x) - sum(x) * sum(x))::DOUBLE AS xx,
           (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy,
           (count(*) * sum(y * y) - sum(y) * sum(y))::DOUBLE AS yy
    FROM (
        SELECT sensor_id, vehicle_count::BIGINT AS x, (100 * avg_speed)::BIGINT AS y FROM traffic_raw
        WHERE vehicle_count BETWEEN 0 AND 1000 AND avg_speed BETWEEN 0 AND 200
    ) GROUP BY sensor_id
)
SELECT sensor_id, readings, (mean_y - xy / nullif(xx, 0) * mean_x) / 100 AS free_speed,
       xy / nullif(xx, 0) / 100 AS slope, xy * xy / nullif(xx * yy, 0) AS r_squared,
       CASE WHEN slope < 0 THEN (10 - free_speed) / slope END AS critical_count
FROM moments
