"""Helpers that build test rows and compare results."""
