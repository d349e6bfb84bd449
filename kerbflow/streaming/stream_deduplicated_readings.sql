SELECT DISTINCT sensor_id, junction_name, event_time, vehicle_count, avg_speed FROM (${valid_messages})
