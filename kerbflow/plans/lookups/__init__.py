"""Routine control room lookup queries on the stored tables."""
