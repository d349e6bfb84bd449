WITH days AS (
    SELECT event_time::DATE AS report_date, sensor_id, speed_threshold,
           count(*) FILTER (avg_speed < speed_threshold) AS slow
    FROM (SELECT *, unnest([5, 10, 15, 20]) AS speed_threshold FROM traffic_raw) GROUP BY ALL
)
SELECT report_date, speed_threshold, alert_threshold, count(*) AS sensors, sum(slow)::BIGINT AS alerts,
       count(*) FILTER (slow >= alert_threshold) AS flagged_sensors
FROM (SELECT *, unnest([3, 5, 10, 20]) AS alert_threshold FROM days)
GROUP BY report_date, speed_threshold, alert_threshold
