SELECT * FROM congestion_windows
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, junction_name, window_start ORDER BY processed_at DESC NULLS LAST, id DESC
) = 1
