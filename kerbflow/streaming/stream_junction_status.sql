WITH totals AS (
    SELECT *, 1 AS n, vehicle_count AS vehicles,
           event_time + INTERVAL 60 MINUTE < max(event_time) OVER () AS silent
    FROM (${valid_messages})
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT sensor_id, junction_name, event_time AS last_event_time, vehicle_count, avg_speed,
       level AS congestion_level, silent
FROM (${scored_totals})
