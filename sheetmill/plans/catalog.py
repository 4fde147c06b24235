"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sheetmill.plans import (
    audits,
    ingest,
    learning,
    ledger,
    payroll,
    roster,
    roster_lines,
    streams,
    templates,
    updates,
)

_QUERY_MODULES = (
    ingest,
    payroll,
    audits,
    templates,
    ledger,
    updates,
    roster,
    roster_lines,
    streams,
    learning,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
