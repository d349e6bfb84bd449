SELECT * FROM (${nightly_report_backfill}) WHERE report_date = DATE '2025-03-18'
