"""Models trained on historical traffic data."""
