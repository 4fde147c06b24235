"""Helpers that build native Spark column expressions."""
