SELECT sensor_id, window_start::DATE AS report_date,
       (count(*) FILTER (level = 'LOW'))::INTEGER AS low_windows,
       (count(*) FILTER (level = 'MODERATE'))::INTEGER AS moderate_windows,
       (count(*) FILTER (level = 'HIGH'))::INTEGER AS high_windows,
       (count(*) FILTER (level = 'CRITICAL'))::INTEGER AS critical_windows,
       (288 - count(*))::INTEGER AS empty_windows, avg(rounded_index)::DOUBLE AS mean_index
FROM (${sensor_windows}) GROUP BY ALL
