"""Congestion windows built from stored readings, and the metrics derived from them."""
