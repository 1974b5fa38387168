"""Streaming sinks over Parquet targets that lose nothing when a write stops halfway.

Every micro-batch writes only its own rows, as a partition named by the batch,
and a replay overwrites that partition alone.  Tables of current values are read
as the row of the newest batch for each key; ``compact`` folds the batches into
a base snapshot that is swapped in with one catalog statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderloom.plans.warehouse import Target, Warehouse


def write_batch_partition(target: Target, rows: DataFrame, batch_id: int, column: str = "batch_id") -> None:
    """Publish a micro-batch's rows as partition ``batch_id``; a replay overwrites it."""
    target.publish_partitions(rows.withColumn(column, F.lit(batch_id).cast("bigint")), [batch_id],
                              mode="overwrite")


class CurrentRows:
    """The newest row per key of a stream that emits full current rows."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str, key: str):
        self.key = key
        self.batches = warehouse.table(name, f"{schema}, batch_id bigint", partition_by="batch_id")
        self.base = warehouse.table(f"{name}_base", f"{schema}, batch_id bigint")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch_partition(self.batches, rows, batch_id)

    def _newest(self) -> DataFrame:
        """Base rows keep their batch, so a batch that is also in the base changes nothing."""
        self.base.ensure()
        self.batches.ensure()
        base = self.base.read()
        folded = base.agg(F.max("batch_id")).first()[0]
        later = self.batches.read()
        if folded is not None:
            later = later.where(F.col("batch_id") > folded)
        rest = [c for c in base.columns if c not in (self.key, "batch_id")]
        newest = base.unionByName(later).groupBy(self.key).agg(F.max_by(F.struct("batch_id", *rest), "batch_id").alias("row"))
        return newest.select(self.key, *(F.col(f"row.{c}").alias(c) for c in [*rest, "batch_id"]))

    def read(self) -> DataFrame:
        return self._newest().drop("batch_id")

    def compact(self) -> None:
        """Fold all batches into a new base snapshot; the stream may go on meanwhile."""
        self.base.replace(self._newest())
