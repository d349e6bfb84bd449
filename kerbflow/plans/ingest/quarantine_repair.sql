WITH invalid AS (
    SELECT *, if(length(sensor_id) <= 20, sensor_id, msg_key) AS sensor,
           CASE WHEN is_object THEN msg_value::JSON END AS doc
    FROM (${decoded_payloads}) ANTI JOIN (${valid_messages}) USING (msg_partition, msg_offset)
),
mended AS (
    SELECT msg_partition, msg_offset, sensor, speed,
           if(length(invalid.junction_name) <= 50, invalid.junction_name, sites.junction_name) AS name,
           coalesce(event_time, broker_time) AS sent,
           coalesce(vehicle_count, CASE WHEN json_type(doc, '$.vehicle_count') = 'VARCHAR'
               AND regexp_full_match((doc ->> '$.vehicle_count'), '[0-9]+')
               THEN TRY_CAST((doc ->> '$.vehicle_count') AS INTEGER) END) AS vehicles,
           coalesce(length(sensor) <= 20 AND length(name) <= 50 AND vehicles IS NOT NULL
                    AND abs(speed) < 999.995, false) AS recovered
    FROM invalid LEFT JOIN sensor_sites AS sites ON sites.sensor_id = sensor
)
SELECT msg_partition, msg_offset, recovered, if(recovered, sensor, NULL) AS sensor_id,
       if(recovered, name, NULL) AS junction_name, if(recovered, sent, NULL) AS event_time,
       if(recovered, vehicles, NULL) AS vehicle_count,
       if(recovered, round(speed, 2), NULL)::DECIMAL(5, 2) AS avg_speed,
       if(recovered, speed < 10, NULL) AS alerted
FROM mended
