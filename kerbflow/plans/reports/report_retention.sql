WITH files AS (
    SELECT file_name, count(*) AS line_count,
           TRY_CAST(regexp_extract(file_name, '^traffic_report_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE)
               AS file_date
    FROM report_lines GROUP BY file_name
)
SELECT file_name, file_date, coalesce(DATE '2025-03-19' - file_date > 30, false) AS removed,
       line_count, if(removed, 0, line_count) AS lines_left
FROM files
