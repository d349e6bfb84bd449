SELECT * FROM critical_traffic WHERE alert_time::DATE = DATE '2025-03-18'
