"""Test suite for sheetmill."""
