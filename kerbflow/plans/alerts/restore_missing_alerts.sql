WITH totals AS (
    SELECT *, 1 AS n, vehicle_count AS vehicles, avg_speed AS speed FROM traffic_raw AS r
    WHERE avg_speed < 10 AND NOT EXISTS (
        FROM critical_traffic AS a WHERE a.sensor_id = r.sensor_id AND a.alert_time = r.event_time
    )
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY id) = 1
)
SELECT id AS reading_id, sensor_id, junction_name, event_time AS alert_time, vehicle_count, avg_speed,
       TRY_CAST(rounded_index AS DECIMAL(5, 2)) AS congestion_index,
       'CRITICAL CONGESTION at ' || junction_name || ': speed=' || avg_speed::DOUBLE
           || ' km/h, vehicles=' || vehicle_count AS alert_message
FROM (${scored_totals})
