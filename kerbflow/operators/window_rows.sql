-- A relation totals, per junction and 5-minute window, as rows of a window table.
SELECT sensor_id, junction_name, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       TRY_CAST(rounded_vehicles AS DECIMAL(8, 2)) AS avg_vehicle_count,
       TRY_CAST(rounded_speed AS DECIMAL(5, 2)) AS avg_speed,
       TRY_CAST(rounded_index AS DECIMAL(5, 2)) AS congestion_index,
       CASE WHEN congestion_index IS NULL THEN 'LOW' ELSE level END AS congestion_level
FROM (${scored_totals})
