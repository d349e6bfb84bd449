WITH days AS (
    SELECT sensor_id, event_time::DATE AS report_date, sum(vehicle_count)::BIGINT AS total_vehicles,
           avg(avg_speed)::DOUBLE AS avg_speed
    FROM traffic_raw GROUP BY ALL
)
SELECT d.*, p.total_vehicles AS prior_vehicles, p.avg_speed AS prior_speed,
       d.total_vehicles / nullif(p.total_vehicles, 0) AS vehicles_ratio,
       d.avg_speed / nullif(p.avg_speed, 0) AS speed_ratio
FROM days AS d LEFT JOIN days AS p ON p.sensor_id = d.sensor_id AND p.report_date = d.report_date - 7
