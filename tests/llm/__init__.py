"""Tests that compare the corpus operators with brute-force results on small synthetic tables."""
