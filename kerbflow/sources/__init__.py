"""Data sources and sinks: topics, tables, CSV reports and databases."""
