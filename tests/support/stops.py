"""Fault injection for simulating a job failure just before commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from sheetmill.storage.store import Change


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Interrupt a job after it writes its files but before it commits, and assert that it fails."""
    with patch.object(
        Change, "commit", side_effect=InterruptedError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
