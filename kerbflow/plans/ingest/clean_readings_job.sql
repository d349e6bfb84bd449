WITH runs AS (${stuck_sensor_runs}),
judged AS (
    SELECT *, CASE
        WHEN id > min(id) OVER (PARTITION BY sensor_id, event_time) THEN 'repeated'
        WHEN vehicle_count NOT BETWEEN 0 AND 1000 OR avg_speed NOT BETWEEN 0 AND 200 THEN 'implausible'
        WHEN event_time NOT BETWEEN ingest_time - INTERVAL 30 DAY AND ingest_time + INTERVAL 30 DAY
            THEN 'misdated'
        WHEN EXISTS (FROM runs WHERE runs.sensor_id = raw.sensor_id
                     AND raw.event_time > run_start AND raw.event_time <= run_end) THEN 'frozen'
        ELSE 'kept' END AS fate
    FROM traffic_raw AS raw
),
fates AS (
    SELECT event_time::DATE AS report_date, sensor_id, count(*) FILTER (fate = 'kept') AS kept,
           count(*) FILTER (fate = 'repeated') AS repeated,
           count(*) FILTER (fate = 'implausible') AS implausible,
           count(*) FILTER (fate = 'misdated') AS misdated, count(*) FILTER (fate = 'frozen') AS frozen
    FROM judged GROUP BY ALL
),
alerts AS (SELECT event_time AS alert_time, sensor_id FROM traffic_raw LIMIT 0),
cleaned AS (WITH readings AS (FROM judged WHERE fate = 'kept') FROM (${report_rows})),
uncleaned AS (WITH readings AS (FROM traffic_raw) FROM (${report_rows}))
SELECT fates.*, cleaned.total_vehicles_day AS total_vehicles, cleaned.peak_hour,
       uncleaned.total_vehicles_day AS raw_total_vehicles, uncleaned.peak_hour AS raw_peak_hour
FROM fates JOIN uncleaned USING (report_date, sensor_id) LEFT JOIN cleaned USING (report_date, sensor_id)
