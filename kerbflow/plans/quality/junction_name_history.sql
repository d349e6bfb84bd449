WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY sensor_id, junction_name ORDER BY event_time) AS run
    FROM (${first_copies})
),
runs AS (
    SELECT sensor_id, junction_name, min(event_time) AS valid_from, count(*) AS readings
    FROM numbered GROUP BY sensor_id, junction_name, run
)
SELECT sensor_id, (row_number() OVER in_time)::INTEGER AS version, junction_name, valid_from,
       lead(valid_from) OVER in_time AS valid_to, readings
FROM runs WINDOW in_time AS (PARTITION BY sensor_id ORDER BY valid_from)
