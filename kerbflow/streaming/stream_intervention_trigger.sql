SELECT event_time::DATE AS report_date, sensor_id, min(event_time) AS first_alert,
       list(event_time ORDER BY event_time)[5] AS triggered_at, count(*)::INTEGER AS alert_count_day
FROM (${valid_messages}) WHERE speed < 10 GROUP BY ALL HAVING count(*) >= 5
