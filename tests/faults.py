"""Fault injection that crashes a job after it writes its files but before the table commit."""

from unittest.mock import patch

from starkiln.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_before_commit(table: Table):
    """Return a context manager in which commits to ``table`` raise ``SimulatedCrash``."""
    return patch.object(
        table, "_save", side_effect=SimulatedCrash("stopped for the test")
    )
