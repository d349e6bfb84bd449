WITH readings AS (SELECT *, event_time::DATE AS reading_date FROM traffic_raw),
sensor_days AS (
    SELECT sensor_id, unnest((SELECT list(DISTINCT reading_date) FROM readings)) AS reading_date
    FROM sensor_sites
    UNION SELECT sensor_id, reading_date FROM readings
)
SELECT sensor_id, reading_date, sensor_id IN (SELECT sensor_id FROM sensor_sites) AS listed,
       count(id) AS readings, count(DISTINCT hour(event_time))::INTEGER AS hours_covered,
       count(*) FILTER (vehicle_count NOT BETWEEN 0 AND 1000 OR avg_speed NOT BETWEEN 0 AND 200)
           AS implausible,
       count(*) FILTER (ingest_time > event_time + INTERVAL 10 MINUTE) AS late_readings
FROM sensor_days LEFT JOIN readings USING (sensor_id, reading_date) GROUP BY sensor_id, reading_date
