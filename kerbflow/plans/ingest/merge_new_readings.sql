WITH inserted AS (
    SELECT * FROM (${valid_messages}) ANTI JOIN traffic_raw USING (sensor_id, event_time)
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, event_time ORDER BY broker_time, msg_partition, msg_offset
    ) = 1
),
merged AS (
    SELECT sensor_id, event_time, vehicle_count, false AS is_new FROM traffic_raw
    UNION ALL
    SELECT sensor_id, event_time, vehicle_count, true FROM inserted
)
SELECT sensor_id, event_time::DATE AS reading_date, count(*) FILTER (NOT is_new) AS stored_rows,
       count(*) FILTER (is_new) AS inserted_rows, sum(vehicle_count)::BIGINT AS total_vehicles
FROM merged GROUP BY ALL
