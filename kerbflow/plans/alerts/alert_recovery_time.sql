SELECT a.id, a.sensor_id, a.alert_time, r.event_time AS recovered_at,
       (epoch_us(r.event_time) - epoch_us(a.alert_time)) // 1000000 AS recovery_seconds
FROM critical_traffic AS a
ASOF LEFT JOIN (SELECT * FROM traffic_raw WHERE avg_speed >= 25) AS r
    ON a.sensor_id = r.sensor_id AND a.alert_time < r.event_time
