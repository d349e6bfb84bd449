WITH RECURSIVE jams AS (
    SELECT sensor_id, alert_time AS jam_start FROM critical_traffic
    QUALIFY coalesce(
        alert_time > lag(alert_time) OVER (PARTITION BY sensor_id ORDER BY alert_time) + INTERVAL 10 MINUTE,
        true
    )
),
roads_out AS MATERIALIZED (
    SELECT jams.*, to_sensor FROM jams JOIN road_links ON from_sensor = sensor_id
    WHERE to_sensor <> from_sensor
),
causes AS MATERIALIZED (
    SELECT j.sensor_id, j.jam_start, c.sensor_id AS cause_sensor, c.jam_start AS cause_start
    FROM roads_out AS j JOIN jams AS c ON c.sensor_id = j.to_sensor
        AND c.jam_start < j.jam_start AND c.jam_start >= j.jam_start - INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY j.sensor_id, j.jam_start ORDER BY c.jam_start DESC, c.sensor_id
    ) = 1
),
traced AS (
    SELECT sensor_id, jam_start, sensor_id AS origin_sensor, jam_start AS origin_start, 0 AS hops
    FROM jams ANTI JOIN causes USING (sensor_id, jam_start)
    UNION ALL
    SELECT c.sensor_id, c.jam_start, origin_sensor, origin_start, hops + 1
    FROM traced AS t JOIN causes AS c ON cause_sensor = t.sensor_id AND cause_start = t.jam_start
)
SELECT * FROM traced
