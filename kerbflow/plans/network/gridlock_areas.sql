WITH RECURSIVE totals AS (
    SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, count(*) AS n,
           sum(vehicle_count) AS vehicles, sum(avg_speed) AS speed
    FROM traffic_raw GROUP BY ALL
),
congested AS (SELECT window_start, sensor_id FROM (${scored_totals}) WHERE rounded_index >= 50),
roads AS (
    SELECT DISTINCT unnest([from_sensor, to_sensor]) AS sensor_id,
                    unnest([to_sensor, from_sensor]) AS neighbour
    FROM road_links
),
edges AS MATERIALIZED (
    SELECT c.window_start, roads.* FROM roads JOIN congested AS c ON c.sensor_id = neighbour
),
reached AS (
    SELECT window_start, sensor_id, sensor_id AS origin FROM congested
    UNION
    SELECT window_start, neighbour, origin FROM reached JOIN edges USING (window_start, sensor_id)
    WHERE origin < neighbour
)
SELECT *, count(*) OVER (PARTITION BY window_start, area_id) AS area_size
FROM (SELECT window_start, sensor_id, min(origin) AS area_id FROM reached GROUP BY ALL)
