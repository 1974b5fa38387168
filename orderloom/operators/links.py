"""Linking ordered quantities to stock groups through the item bridge.

An item may sit in several groups, in none, or twice in one group under two
bridge rows.  Reports differ in what they count:

* a repeated bridge row links a line again (quantity counts twice), but the
  line is still one distinct line;
* an unknown group id (absent from ``stock_groups``) is kept by long-form
  reports and dropped by reports over known groups;
* an item with no bridge row links to a null group in long-form reports.

To keep the fan-out small, lines are first summed per (period, item) -- the
map-side partial aggregate also absorbs a hot item -- and only those sums meet
the bridge, which is itself reduced to one row per (item, group) with its
multiplicity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderloom.functions.broadcast import bounded_broadcast


def bridge_pairs(bridge: DataFrame) -> DataFrame:
    """``stock_item_id, stock_group_id, bridge_rows`` (multiplicity of the pair)."""
    return bridge.groupBy("stock_item_id", "stock_group_id").agg(F.count(F.lit(1)).alias("bridge_rows"))


def item_period_sums(lines: DataFrame, period_cols) -> DataFrame:
    """Quantity and distinct line count per (period..., stock_item_id)."""
    return lines.groupBy(*period_cols, "stock_item_id").agg(
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def link_to_groups(item_sums: DataFrame, bridge: DataFrame, groups: DataFrame, period_cols,
                   keep_unknown: bool = True) -> DataFrame:
    """Quantity and lines per (period..., stock_group_id[, stock_group_name]).

    ``keep_unknown=True`` gives the long form: unknown group ids are kept with a
    null name and ungrouped items appear under a null group.  ``False`` keeps
    only groups present in ``groups``.
    """
    pairs = bridge_pairs(bridge)
    dims = bounded_broadcast(groups)
    if keep_unknown:
        linked = item_sums.join(pairs, "stock_item_id", "left")
    else:
        pairs = pairs.join(dims.select("stock_group_id"), "stock_group_id", "left_semi")
        linked = item_sums.join(pairs, "stock_item_id", "inner")
    weight = F.coalesce(F.col("bridge_rows"), F.lit(1))
    out = linked.groupBy(*period_cols, "stock_group_id").agg(
        F.sum(F.col("quantity") * weight).cast("bigint").alias("quantity"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    return out.join(dims, "stock_group_id", "left")
