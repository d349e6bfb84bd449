WITH memberships AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest(range(0, 60, 5)))
                  AS peak_start
    FROM traffic_raw
),
spans AS (
    SELECT sensor_id, event_time::DATE AS report_date, peak_start, count(*) AS readings,
           sum(vehicle_count) / count(*) AS avg_vehicles, avg(avg_speed)::DOUBLE AS avg_speed
    FROM memberships
    WHERE peak_start BETWEEN event_time::DATE AND event_time::DATE + INTERVAL 23 HOUR
    GROUP BY ALL
)
SELECT * FROM spans
QUALIFY row_number() OVER (PARTITION BY sensor_id, report_date ORDER BY avg_vehicles DESC, peak_start) = 1
