"""Batch jobs: each reads its input, commits its outputs to a table store and logs a summary."""
