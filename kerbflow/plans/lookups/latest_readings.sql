SELECT (row_number() OVER (ORDER BY event_time DESC, sensor_id, id))::INTEGER AS place, *
FROM traffic_raw QUALIFY place <= 20
