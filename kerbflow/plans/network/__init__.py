"""Congestion and policing on the road network."""
