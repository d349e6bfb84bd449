SELECT (row_number() OVER (ORDER BY window_start DESC, sensor_id, junction_name))::INTEGER AS place, *
FROM (${current_windows}) QUALIFY place <= 10
