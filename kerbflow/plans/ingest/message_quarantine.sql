SELECT msg_partition, msg_offset,
       CASE WHEN NOT is_object THEN 'payload is not a JSON object'
            WHEN sensor_id IS NULL THEN 'sensor_id is missing or not a string'
            WHEN junction_name IS NULL THEN 'junction_name is missing or not a string'
            WHEN event_time IS NULL THEN 'timestamp is missing or not an ISO-8601 date and time'
            WHEN vehicle_count IS NULL THEN 'vehicle_count is missing or not a 32-bit integer'
            WHEN avg_speed IS NULL THEN 'avg_speed is missing or not a number'
            WHEN length(sensor_id) > 20 THEN 'sensor_id is too long'
            WHEN length(junction_name) > 50 THEN 'junction_name is too long'
            ELSE 'avg_speed is out of range' END AS reject_reason,
       msg_value
FROM (${decoded_payloads}) ANTI JOIN (${valid_messages}) USING (msg_partition, msg_offset)
