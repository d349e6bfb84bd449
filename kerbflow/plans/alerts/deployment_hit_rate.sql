SELECT r.report_date, r.sensor_id, r.peak_hour, count(a.id) AS next_day_alerts,
       count(*) FILTER (hour(a.alert_time) = r.peak_hour) AS alerts_in_peak_hour,
       alerts_in_peak_hour / nullif(next_day_alerts, 0) AS hit_rate
FROM (${nightly_report_backfill}) AS r
LEFT JOIN critical_traffic AS a ON a.sensor_id = r.sensor_id AND a.alert_time::DATE = r.report_date + 1
WHERE r.intervention_needed GROUP BY r.report_date, r.sensor_id, r.peak_hour
