WITH flagged AS (
    SELECT *, report_date - (row_number() OVER (PARTITION BY sensor_id ORDER BY report_date))::INTEGER
                  AS streak
    FROM (${newest_reports}) WHERE intervention_needed
),
voted AS (SELECT *, count(*) OVER (PARTITION BY sensor_id, streak, peak_hour) AS votes FROM flagged)
SELECT sensor_id, min(report_date) AS first_date, max(report_date) AS last_date,
       count(*)::INTEGER AS streak_days, sum(alert_count_day)::BIGINT AS total_alerts,
       first(peak_hour ORDER BY votes DESC, peak_hour) AS usual_peak_hour
FROM voted GROUP BY sensor_id, streak HAVING count(*) >= 2
