SELECT event_time::DATE AS report_date, sensor_id, junction_name,
       hour(event_time)::INTEGER AS hour_of_day, avg(vehicle_count) AS avg_vehicles,
       avg(avg_speed)::DOUBLE AS avg_speed, count(*) AS reading_count
FROM traffic_raw GROUP BY ALL
