WITH days AS (
    SELECT sensor_id, max(epoch_us(event_time) - epoch_us(ingest_time)) / 1e6 AS ahead
    FROM traffic_raw WHERE ingest_time IS NOT NULL GROUP BY sensor_id, ingest_time::DATE
)
SELECT sensor_id, count(*)::INTEGER AS days, median(ahead) AS offset_seconds,
       CASE WHEN offset_seconds > 60 THEN 'fast' WHEN offset_seconds < -60 THEN 'slow' ELSE 'ok' END
           AS clock
FROM days GROUP BY sensor_id
