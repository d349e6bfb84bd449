WITH stored AS (
    SELECT event_time::DATE AS report_date, sensor_id, count(*) AS readings,
           sum(vehicle_count)::BIGINT AS total_vehicles
    FROM traffic_raw GROUP BY ALL
),
once AS (
    SELECT event_time::DATE AS report_date, sensor_id, count(*) AS distinct_readings,
           sum(vehicle_count)::BIGINT AS distinct_vehicles
    FROM (${first_copies}) GROUP BY ALL
),
raised AS (
    SELECT alert_time::DATE AS report_date, sensor_id, count(*) AS n, count(DISTINCT alert_time) AS times
    FROM critical_traffic GROUP BY ALL
)
SELECT report_date, sensor_id, readings, distinct_readings, total_vehicles, distinct_vehicles,
       coalesce(n, 0) AS alerts, coalesce(times, 0) AS distinct_alerts,
       alerts >= 5 AND distinct_alerts < 5 AS false_intervention
FROM stored JOIN once USING (report_date, sensor_id) LEFT JOIN raised USING (report_date, sensor_id)
