-- The report of the relations readings and alerts, with means rounded half to even.
WITH hours AS (
    SELECT event_time::DATE AS report_date, sensor_id, junction_name,
           hour(event_time)::INTEGER AS peak_hour, count(*) AS n,
           100 * sum(vehicle_count) AS v, (100 * sum(avg_speed))::HUGEINT AS s
    FROM readings GROUP BY ALL
),
peaks AS (
    SELECT *, (sum(v) OVER (PARTITION BY report_date, sensor_id) // 100)::BIGINT AS total_vehicles_day
    FROM hours
    QUALIFY row_number() OVER (
        PARTITION BY report_date, sensor_id
        ORDER BY v * 1000000000000000000 // n DESC, peak_hour, junction_name
    ) = 1
),
counts AS (SELECT alert_time::DATE AS report_date, sensor_id, count(*) AS raised FROM alerts GROUP BY ALL)
SELECT report_date, sensor_id, junction_name, peak_hour,
       TRY_CAST((sign(v) * ((2 * abs(v) + n - 1 + abs(v) // n % 2) // (2 * n)))::BIGINT * 0.01
                AS DECIMAL(8, 2)) AS peak_vehicle_count,
       TRY_CAST((sign(s) * ((2 * abs(s) + n - 1 + abs(s) // n % 2) // (2 * n)))::BIGINT * 0.01
                AS DECIMAL(5, 2)) AS peak_avg_speed,
       total_vehicles_day, coalesce(raised, 0)::INTEGER AS alert_count_day,
       alert_count_day >= 5 AS intervention_needed
FROM peaks LEFT JOIN counts USING (report_date, sensor_id)
