WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY avg_speed) AS position,
           count(*) OVER (PARTITION BY sensor_id) AS n
    FROM (${first_copies})
    WHERE vehicle_count BETWEEN 0 AND 1000 AND avg_speed > 0 AND avg_speed <= 200
),
free AS (SELECT sensor_id, avg_speed AS free_speed FROM counted WHERE position = (85 * n + 99) // 100),
approaches AS (
    SELECT to_sensor AS sensor_id, avg(length_m) AS approach_m
    FROM road_links WHERE length_m > 0 AND from_sensor <> to_sensor GROUP BY ALL
),
days AS (
    SELECT event_time::DATE AS report_date, sensor_id, free_speed, approach_m,
           sum(vehicle_count)::BIGINT AS total_vehicles,
           sum(vehicle_count * approach_m / 1000 * greatest(0, 1 / avg_speed - 1 / free_speed))
               AS lost_hours
    FROM counted JOIN free USING (sensor_id) LEFT JOIN approaches USING (sensor_id) GROUP BY ALL
)
SELECT *, 3600 * lost_hours / nullif(total_vehicles, 0) AS seconds_per_vehicle FROM days
