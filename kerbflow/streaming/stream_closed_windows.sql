SELECT * FROM (${stream_congestion_windows})
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(event_time) FROM (${valid_messages}))
