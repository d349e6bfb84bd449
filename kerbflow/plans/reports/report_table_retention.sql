SELECT * FROM nightly_report WHERE DATE '2025-02-10' - report_date <= 30
