"""Broadcasting small dimension tables behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The count is one small job over a dimension table.  Beyond the bound the
    DataFrame is returned unchanged and the planner falls back to a shuffle
    join (adaptive execution may still broadcast it if it proves small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
