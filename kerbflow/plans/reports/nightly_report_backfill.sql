WITH readings AS (FROM traffic_raw), alerts AS (FROM critical_traffic)
SELECT * FROM (${report_rows})
