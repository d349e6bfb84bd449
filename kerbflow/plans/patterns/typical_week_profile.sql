SELECT sensor_id, isodow(event_time)::INTEGER AS day_of_week, hour(event_time)::INTEGER AS hour_of_day,
       count(*) AS readings, count(DISTINCT event_time::DATE)::INTEGER AS days_seen,
       avg(vehicle_count) AS avg_vehicles, avg(r.avg_speed)::DOUBLE AS avg_speed,
       stddev_samp(r.avg_speed) AS speed_stddev, avg((r.avg_speed < 10)::INTEGER) AS slow_share
FROM traffic_raw AS r GROUP BY ALL
