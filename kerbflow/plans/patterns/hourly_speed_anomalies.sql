-- The tiny margin keeps floating point from taking an exact half for less.
WITH hours AS (
    SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
           avg(avg_speed)::DOUBLE AS avg_speed
    FROM traffic_raw GROUP BY ALL
)
SELECT *, median(avg_speed) OVER peers AS usual_speed, (count(*) OVER peers)::INTEGER AS peer_hours
FROM hours WINDOW peers AS (PARTITION BY sensor_id, hour(hour_start), isodow(hour_start) > 5)
QUALIFY peer_hours >= 3 AND avg_speed < usual_speed / 2 - 1e-11
