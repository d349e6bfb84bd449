WITH readings AS (${stream_raw_readings}), alerts AS (${stream_critical_alerts})
SELECT * FROM (${report_rows})
