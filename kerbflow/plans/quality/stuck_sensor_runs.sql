WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY sensor_id, vehicle_count, avg_speed ORDER BY event_time) AS run
    FROM (${first_copies})
)
SELECT sensor_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS readings,
       vehicle_count, avg_speed
FROM numbered GROUP BY sensor_id, vehicle_count, avg_speed, run HAVING count(*) >= 10
