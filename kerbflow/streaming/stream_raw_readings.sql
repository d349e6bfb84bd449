SELECT sensor_id, junction_name, event_time, vehicle_count, round(speed, 2)::DECIMAL(5, 2) AS avg_speed
FROM (${valid_messages})
