"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest reference table (rows) that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                         bounded_by: DataFrame | None = None) -> DataFrame:
    """Broadcast a reference table only after checking its row count.

    Meant for small source tables (code sets, supplied vocabularies) whose count
    is cheap to read; ``bounded_by`` names a source table that ``df`` cannot
    outgrow (a filter or aggregate of it), whose count Parquet answers from
    metadata. Larger tables are returned unchanged, and the planner picks a
    shuffle join instead.
    """
    counted = bounded_by if bounded_by is not None else df
    return F.broadcast(df) if counted.count() <= max_rows else df
