WITH located AS (
    SELECT traffic_raw.*, event_time::DATE AS report_date, coalesce(district, 'UNKNOWN') AS district,
           CASE WHEN vehicle_count BETWEEN 1 AND 1000 THEN vehicle_count END AS weight
    FROM traffic_raw LEFT JOIN sensor_sites USING (sensor_id)
)
SELECT ['district_day', 'district', 'day', 'city'][1 + grouping(district, report_date)] AS grain,
       district, report_date, count(DISTINCT sensor_id) AS sensors, count(*) AS readings,
       count(*) FILTER (avg_speed < 10) AS slow_readings, sum(vehicle_count)::BIGINT AS total_vehicles,
       sum(weight * avg_speed)::DOUBLE / sum(weight) AS weighted_speed
FROM located GROUP BY CUBE (district, report_date) HAVING count(*) > 0
