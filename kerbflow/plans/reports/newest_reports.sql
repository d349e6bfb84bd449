SELECT * FROM nightly_report
QUALIFY row_number() OVER (PARTITION BY report_date, sensor_id ORDER BY id DESC) = 1
