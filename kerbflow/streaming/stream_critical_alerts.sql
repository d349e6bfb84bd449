WITH totals AS (SELECT *, 1 AS n, vehicle_count AS vehicles FROM (${valid_messages}) WHERE speed < 10)
SELECT sensor_id, junction_name, event_time AS alert_time, vehicle_count,
       rounded_speed::DECIMAL(5, 2) AS avg_speed,
       TRY_CAST(rounded_index AS DECIMAL(5, 2)) AS congestion_index,
       'CRITICAL CONGESTION at ' || junction_name || ': speed='
           || regexp_replace(speed::VARCHAR, '(\.\d+?)0*$', '\1')
           || ' km/h, vehicles=' || vehicle_count AS alert_message
FROM (${scored_totals})
