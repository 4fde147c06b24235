"""Readers for archives, workbooks, stored grids and JSON-lines rosters."""
