"""The closure predicate used by every closure report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def closed_flag(is_open: str = "is_open", wait_time: str = "wait_time") -> Column:
    """A ride is closed when it is not operating and reports no wait.

    A ride that is not operating but still reports a wait is not closed.
    NULL inputs give false, so every row is either closed or open.
    """
    return F.coalesce(~F.col(is_open) & (F.col(wait_time) == 0), F.lit(False))


def open_flag(is_open: str = "is_open", wait_time: str = "wait_time") -> Column:
    """Every row that is not closed."""
    return ~closed_flag(is_open, wait_time)
