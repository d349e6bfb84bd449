-- The decoded messages that fit the readings table.
SELECT * FROM (${decoded_payloads})
WHERE length(sensor_id) <= 20 AND length(junction_name) <= 50 AND event_time IS NOT NULL
  AND vehicle_count IS NOT NULL AND abs(speed) < 999.995
