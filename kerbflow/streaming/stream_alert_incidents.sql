WITH alerts AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time)
                  + INTERVAL 10 MINUTE AS opens
    FROM (${valid_messages}) WHERE speed < 10
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_time) AS incident
    FROM alerts
)
SELECT sensor_id, min(event_time) AS first_alert, max(event_time) AS last_alert, count(*) AS alerts,
       min(avg_speed) AS lowest_speed, max(vehicle_count) AS most_vehicles
FROM numbered GROUP BY sensor_id, incident
