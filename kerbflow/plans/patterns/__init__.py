"""Baseline traffic patterns and anomalies."""
