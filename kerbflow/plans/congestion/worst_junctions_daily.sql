WITH days AS (
    SELECT window_start::DATE AS report_date, coalesce(district, 'UNKNOWN') AS district, sensor_id,
           (count(*) FILTER (rounded_index >= 50))::INTEGER AS congested_windows,
           max(rounded_index)::DOUBLE AS peak_index
    FROM (${sensor_windows}) LEFT JOIN sensor_sites USING (sensor_id) GROUP BY ALL
)
SELECT report_date, district, (row_number() OVER (
    PARTITION BY report_date, district ORDER BY congested_windows DESC, peak_index DESC, sensor_id
))::INTEGER AS place, sensor_id, congested_windows, peak_index
FROM days WHERE congested_windows > 0 QUALIFY place <= 3
