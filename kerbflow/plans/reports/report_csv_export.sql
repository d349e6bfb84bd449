SELECT 'traffic_report_' || report_date || '.csv' AS file_name, report_date, sensor_id, junction_name,
       printf('%02d:00 - %02d:00', peak_hour, peak_hour + 1) AS peak_hour_label,
       peak_vehicle_count::DOUBLE AS avg_vehicles_peak_hour,
       peak_avg_speed::DOUBLE AS avg_speed_peak_hour_kmh, total_vehicles_day,
       alert_count_day AS critical_alerts_day,
       if(stored.intervention_needed, 'YES', 'NO') AS intervention_needed,
       if(stored.intervention_needed, 'Deploy traffic police at peak hour',
          'Standard monitoring sufficient') AS recommendation
FROM (${newest_reports}) AS stored
