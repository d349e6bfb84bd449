WITH split AS (
    SELECT file_name, line_no, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM report_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){10}')
),
typed AS (
    SELECT file_name, line_no, TRY_CAST(f[1] AS DATE) AS report_date, f[2] AS sensor_id,
           f[3] AS junction_name, TRY_CAST(f[4][1:2] AS INTEGER) AS peak_hour,
           TRY_CAST(f[5] AS DECIMAL(8, 2)) AS peak_vehicle_count,
           TRY_CAST(f[6] AS DECIMAL(5, 2)) AS peak_avg_speed,
           TRY_CAST(f[7] AS BIGINT) AS total_vehicles_day,
           TRY_CAST(f[8] AS INTEGER) AS alert_count_day, f[9] = 'YES' AS intervention_needed
    FROM split
    WHERE f[1] ~ '^\d{4}-\d\d-\d\d$' AND f[2] <> '' AND f[3] <> '' AND f[4] ~ '^\d\d:00 - \d\d:00$'
      AND f[5] ~ '^[+-]?\d+(\.\d\d?)?$' AND f[6] ~ '^[+-]?\d+(\.\d\d?)?$'
      AND f[7] ~ '^[+-]?\d+$' AND f[8] ~ '^[+-]?\d+$' AND f[9] IN ('YES', 'NO')
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
