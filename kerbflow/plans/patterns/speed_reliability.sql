WITH sorted AS (
    SELECT sensor_id, count(*) AS readings, list(avg_speed ORDER BY avg_speed) AS speeds
    FROM traffic_raw GROUP BY ALL
)
SELECT sensor_id, readings, speeds[(5 * readings + 99) // 100] AS speed_p05,
       speeds[(50 * readings + 99) // 100] AS speed_p50,
       speeds[(85 * readings + 99) // 100] AS speed_p85,
       CASE WHEN speed_p05 > 0 THEN speed_p85::DOUBLE / speed_p05::DOUBLE END AS delay_factor
FROM sorted
