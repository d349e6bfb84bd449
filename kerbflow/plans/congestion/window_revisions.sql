WITH windows AS (
    SELECT window_start, list(v ORDER BY processed_at NULLS FIRST, id) AS history
    FROM congestion_windows AS v GROUP BY sensor_id, junction_name, window_start
)
SELECT window_start::DATE AS window_date, history[1].congestion_level AS first_level,
       history[-1].congestion_level AS final_level, count(*) AS windows,
       sum(len(history))::BIGINT AS versions,
       max(abs(history[-1].congestion_index - history[1].congestion_index))::DOUBLE
           AS largest_index_change
FROM windows GROUP BY ALL
