SELECT sensor_id, count(*) AS readings, min(event_time) AS first_seen, max(event_time) AS last_seen,
       (SELECT min(s.sensor_id) FROM sensor_sites AS s
        WHERE lower(trim(s.sensor_id, ' ')) = lower(trim(r.sensor_id, ' '))) AS listed_as
FROM traffic_raw AS r WHERE sensor_id NOT IN (SELECT sensor_id FROM sensor_sites) GROUP BY sensor_id
