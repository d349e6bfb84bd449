"""Ingests messages into tables and exports stored rows to a topic or database."""
