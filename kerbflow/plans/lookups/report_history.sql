SELECT row_number() OVER (ORDER BY report_date DESC, sensor_id, id) AS place, * FROM nightly_report
