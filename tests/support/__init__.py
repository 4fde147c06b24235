"""Test helpers: small input datasets, pure-Python reference implementations and comparison utilities."""
