SELECT report.* EXCLUDE (total_vehicles_day, alert_count_day, intervention_needed),
       reading_count AS peak_readings, total_vehicles_day
FROM (${nightly_report_backfill}) AS report
JOIN (SELECT *, hour_of_day AS peak_hour FROM (${hourly_profile}))
    USING (report_date, sensor_id, junction_name, peak_hour)
