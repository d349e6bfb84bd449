WITH stored AS (${newest_reports}),
writes AS (
    SELECT event_time::DATE AS report_date, sensor_id, ingest_time AS written_at FROM traffic_raw
    UNION ALL
    SELECT alert_time::DATE, sensor_id, created_at FROM critical_traffic
),
stale AS (
    SELECT report_date, sensor_id FROM stored JOIN writes USING (report_date, sensor_id)
    WHERE coalesce(written_at > generated_at, true)
),
fresh AS (SELECT * FROM (${nightly_report_backfill}) SEMI JOIN stale USING (report_date, sensor_id))
SELECT *, true AS restated FROM fresh
UNION ALL BY NAME
SELECT * EXCLUDE (id, generated_at), false AS restated
FROM stored ANTI JOIN fresh USING (report_date, sensor_id)
