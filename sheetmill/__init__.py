"""Turn large collections of messy payroll spreadsheets into clean tables with Spark."""

__version__ = "0.1.0"
