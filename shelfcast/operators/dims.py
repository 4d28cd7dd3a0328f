"""Join helpers for dimension-sized tables.

A side is broadcast only after a bounded count proves it small; a larger
side falls back to a shuffle join that adaptive execution may still
convert at run time.  The count stops after ``max_rows + 1`` rows, so the
check costs little even when the side turns out to be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a table may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def is_small(frame: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``frame`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return frame.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(frame: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(frame)`` if it has at most ``max_rows`` rows, else ``frame`` unchanged."""
    return F.broadcast(frame) if is_small(frame, max_rows) else frame

