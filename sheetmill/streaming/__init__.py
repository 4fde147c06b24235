"""Structured Streaming jobs that incrementally update table stores as input arrives."""
