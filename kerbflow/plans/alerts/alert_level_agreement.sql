WITH totals AS (
    SELECT event_time::DATE AS report_date, 1 AS n, vehicle_count AS vehicles, avg_speed AS speed
    FROM traffic_raw WHERE vehicle_count BETWEEN 0 AND 1000 AND avg_speed BETWEEN 0 AND 200
)
SELECT report_date, level AS congestion_level, count(*) AS readings,
       count(*) FILTER (speed < 10) AS alerts, alerts / readings AS alert_share
FROM (${scored_totals}) GROUP BY report_date, level
