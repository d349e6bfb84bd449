SELECT traffic_raw.*, copies, conflicting
FROM traffic_raw JOIN (
    SELECT min(id) AS id, count(*) AS copies,
           count(DISTINCT (junction_name, vehicle_count, avg_speed)) > 1 AS conflicting
    FROM traffic_raw GROUP BY sensor_id, event_time
) USING (id)
