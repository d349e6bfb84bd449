SELECT msg_partition, msg_offset, sensor_id, junction_name, event_time, vehicle_count, avg_speed
FROM (${decoded_payloads})
