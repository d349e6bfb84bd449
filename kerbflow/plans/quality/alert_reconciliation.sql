WITH read AS (
    SELECT sensor_id, event_time, count(*) FILTER (avg_speed < 10) AS slow,
           count(*) FILTER (avg_speed = 10) AS edge
    FROM traffic_raw GROUP BY ALL
),
raised AS (SELECT sensor_id, alert_time AS event_time, count(*) AS n FROM critical_traffic GROUP BY ALL)
SELECT sensor_id, event_time, coalesce(slow, 0) AS slow_readings, coalesce(edge, 0) AS edge_readings,
       coalesce(n, 0) AS alerts, if(alerts < slow_readings, 'missing_alert', 'extra_alert') AS finding
FROM read FULL JOIN raised USING (sensor_id, event_time)
WHERE alerts NOT BETWEEN slow_readings AND slow_readings + edge_readings
