SELECT * EXCLUDE (id, generated_at), id AS stored_id FROM nightly_report
UNION ALL BY NAME
SELECT * FROM (${nightly_report_backfill}) ANTI JOIN nightly_report USING (report_date, sensor_id)
