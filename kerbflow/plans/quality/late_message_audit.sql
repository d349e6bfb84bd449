WITH batched AS (
    SELECT sensor_id, event_time, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 30 SECOND, broker_time) AS batch
    FROM (${valid_messages})
),
clocks AS (
    SELECT batch, max(max(event_time)) OVER (
        ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS clock
    FROM batched GROUP BY batch
),
judged AS (
    SELECT *, window_start + to_minutes(5 + allowance_minutes) <= clock AS late
    FROM (SELECT *, unnest([1, 10, 60]) AS allowance_minutes FROM batched JOIN clocks USING (batch))
)
SELECT sensor_id, allowance_minutes, count(*) AS messages, count(*) FILTER (late) AS dropped,
       count(DISTINCT window_start) FILTER (late) AS windows_affected
FROM judged GROUP BY ALL
