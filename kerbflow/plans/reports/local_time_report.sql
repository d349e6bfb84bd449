WITH readings AS (SELECT * REPLACE (event_time + INTERVAL 330 MINUTE AS event_time) FROM traffic_raw),
alerts AS (SELECT * REPLACE (alert_time + INTERVAL 330 MINUTE AS alert_time) FROM critical_traffic)
SELECT * FROM (${report_rows})
