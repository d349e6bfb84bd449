SELECT * FROM traffic_raw
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY id) = 1
