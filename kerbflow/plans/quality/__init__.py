"""Data quality checks for the message topic, stored tables and sensors."""
