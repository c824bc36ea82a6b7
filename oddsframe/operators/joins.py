"""Join helpers: broadcast a side only once its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that is broadcast.  Dimensions such as the team list or one
#: row per model stay far below it; a larger side is joined by a shuffle instead.
BROADCAST_MAX_ROWS = 50_000


def rows_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> list | None:
    """The rows of ``df`` when it has at most ``max_rows`` of them, else None (at most ``max_rows + 1`` are fetched)."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The side as a broadcast local table when it has at most ``max_rows`` rows, else unchanged.

    At most ``max_rows + 1`` rows are fetched to find out, and a small side is
    computed only once: the join then reads the fetched rows instead of
    recomputing the side's plan.  A larger side keeps its plan and the planner
    (with adaptive execution) picks a shuffled join.
    """
    rows = rows_if_small(df, max_rows)
    if rows is None:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
