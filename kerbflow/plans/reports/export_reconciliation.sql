WITH exported AS (
    SELECT * FROM (${report_csv_import}) WHERE file_name = 'traffic_report_' || report_date || '.csv'
    QUALIFY row_number() OVER (PARTITION BY report_date, sensor_id ORDER BY line_no DESC) = 1
),
stored AS (${newest_reports})
SELECT report_date, sensor_id,
       CASE WHEN e.line_no IS NULL THEN 'not_exported' WHEN s.id IS NULL THEN 'not_stored'
            ELSE 'differs' END AS finding,
       concat_ws(',',
           if(e.junction_name <> s.junction_name, 'junction_name', NULL),
           if(e.peak_hour <> s.peak_hour, 'peak_hour', NULL),
           if(e.peak_vehicle_count <> s.peak_vehicle_count, 'peak_vehicle_count', NULL),
           if(e.peak_avg_speed <> s.peak_avg_speed, 'peak_avg_speed', NULL),
           if(e.total_vehicles_day <> s.total_vehicles_day, 'total_vehicles_day', NULL),
           if(e.alert_count_day <> s.alert_count_day, 'alert_count_day', NULL),
           if(e.intervention_needed <> s.intervention_needed, 'intervention_needed', NULL)
       ) AS fields
FROM exported AS e FULL JOIN stored AS s USING (report_date, sensor_id)
WHERE report_date IN (SELECT report_date FROM exported INTERSECT SELECT report_date FROM stored)
  AND (finding <> 'differs' OR fields <> '')
