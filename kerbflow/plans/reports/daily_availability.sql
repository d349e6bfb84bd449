WITH dates AS (
    SELECT range::DATE AS report_date FROM range(DATE '2025-03-01', DATE '2025-03-21', INTERVAL 1 DAY)
    UNION SELECT event_time::DATE FROM traffic_raw
)
SELECT report_date, report_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-20' AS in_range,
       count(id) AS readings, count(DISTINCT sensor_id) AS sensors, count(id) > 0 AS available
FROM dates LEFT JOIN traffic_raw ON event_time::DATE = report_date GROUP BY report_date
