"""Streaming quantity per order day and stock group, accepting rows up to seven days late.

A line counts when its order has a header and both the line and the header
were last edited from midnight of the order day until eight days later.  The header and line
streams are de-duplicated (copies share ``last_edited_when``) and joined on
``order_id`` with an event-time range, which lets Spark drop join state once
the watermark has passed a row's time plus the lateness allowance.  Lines that arrive too late are filtered after the
join, whatever the batching.

Each micro-batch's counted quantities, linked to known groups through the
static bridge, are written as that batch's own partition of a delta table, so
a replayed batch overwrites its own rows.  ``compact`` folds the deltas of
finished batches into a base snapshot that records the last batch it covers,
swapped in as one unit; the result is the base plus the deltas of later
batches, so it is the same before, during and after a compaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.functions.broadcast import bounded_broadcast
from orderloom.operators.links import bridge_pairs
from orderloom.plans.warehouse import Warehouse
from orderloom.streaming.order_totals import HEADER_SCHEMA, LINE_SCHEMA, event_time
from orderloom.streaming.sinks import write_batch_partition

LATENESS_DAYS = 7
DELTA_SCHEMA = "order_date date, stock_group_id int, quantity bigint, batch_id bigint"
# The compacted sums; one marker row (null day and group) carries the last batch folded in.
BASE_SCHEMA = "order_date date, stock_group_id int, quantity bigint, through_batch bigint"


def counted_lines(headers: DataFrame, lines: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    allowance = f"INTERVAL {lateness_days + 1} DAYS"
    h = headers.withColumn("h_time", event_time("last_edited_when")) \
        .withWatermark("h_time", f"{lateness_days + 1} days") \
        .dropDuplicates(["order_id", "h_time"]) \
        .where(F.expr(f"h_time >= CAST(order_date AS TIMESTAMP) AND h_time < CAST(order_date AS TIMESTAMP) + {allowance}")) \
        .select(F.col("order_id").alias("h_order_id"), "order_date", "h_time")
    l = lines.withColumn("l_time", event_time("last_edited_when")) \
        .withWatermark("l_time", f"{lateness_days + 1} days") \
        .dropDuplicates(["order_line_id", "l_time"]) \
        .select("order_id", "stock_item_id", "quantity", "l_time")
    cond = (F.col("order_id") == F.col("h_order_id")) & \
        F.expr(f"l_time >= CAST(order_date AS TIMESTAMP) AND l_time < CAST(order_date AS TIMESTAMP) + {allowance}") & \
        (F.col("l_time") >= F.expr(f"h_time - {allowance}")) & \
        (F.col("l_time") <= F.expr(f"h_time + {allowance}"))
    return l.join(h, cond, "inner").select("order_date", "stock_item_id", "quantity")


def start(spark: SparkSession, headers_dir: str, lines_dir: str, bridge: DataFrame, groups: DataFrame,
          warehouse: Warehouse, checkpoint: str, files_per_trigger: int = 1000):
    target = warehouse.table("daily_group_quantity_deltas", DELTA_SCHEMA, partition_by="batch_id")
    target.ensure()
    pairs = bridge_pairs(bridge).join(groups.select("stock_group_id"), "stock_group_id", "left_semi")
    pairs = bounded_broadcast(pairs, max_rows=200_000)
    headers = spark.readStream.schema(HEADER_SCHEMA).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(headers_dir)
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(lines_dir)
    counted = counted_lines(headers, lines)

    def apply(batch: DataFrame, batch_id: int) -> None:
        per_item = batch.groupBy("order_date", "stock_item_id").agg(F.sum("quantity").alias("quantity"))
        deltas = per_item.join(pairs, "stock_item_id").groupBy("order_date", "stock_group_id").agg(
            F.sum(F.col("quantity") * F.col("bridge_rows")).cast("bigint").alias("quantity"))
        write_batch_partition(target, deltas, batch_id)

    return (counted.writeStream.outputMode("append").foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _tables(warehouse: Warehouse):
    deltas = warehouse.table("daily_group_quantity_deltas", DELTA_SCHEMA, partition_by="batch_id")
    base = warehouse.table("daily_group_quantity_base", BASE_SCHEMA)
    return deltas, base


def _through(base: DataFrame) -> int:
    mark = base.where(F.col("order_date").isNull()).agg(F.max("through_batch")).first()[0]
    return -1 if mark is None else int(mark)


def compact(warehouse: Warehouse) -> int:
    """Fold the deltas of every published batch into the base snapshot; returns the last batch folded.

    The new base (previous sums plus the deltas after the previous mark, up to
    the newest published batch) is written as a new snapshot and swapped in
    with one catalog statement.  Deltas at or below the mark are ignored by
    readers afterwards, so the stream may keep running meanwhile.
    """
    deltas_t, base_t = _tables(warehouse)
    deltas_t.ensure()
    base_t.ensure()
    published = deltas_t.partition_values()
    base = base_t.read()
    previous = _through(base)
    newest = max(published, default=previous)
    if newest <= previous:
        return previous
    window = deltas_t.read().where((F.col("batch_id") > previous) & (F.col("batch_id") <= newest))
    sums = base.where(F.col("order_date").isNotNull()).select("order_date", "stock_group_id", "quantity") \
        .unionByName(window.select("order_date", "stock_group_id", "quantity")) \
        .groupBy("order_date", "stock_group_id").agg(F.sum("quantity").cast("bigint").alias("quantity")) \
        .withColumn("through_batch", F.lit(newest).cast("bigint"))
    marker = warehouse.spark.createDataFrame([(None, None, 0, newest)], BASE_SCHEMA)
    base_t.replace(sums.unionByName(marker))
    return newest


def result(warehouse: Warehouse) -> DataFrame:
    deltas_t, base_t = _tables(warehouse)
    base_t.ensure()
    base = base_t.read()
    through = _through(base)
    rows = base.where(F.col("order_date").isNotNull()).select("order_date", "stock_group_id", "quantity") \
        .unionByName(deltas_t.read().where(F.col("batch_id") > through)
                     .select("order_date", "stock_group_id", "quantity"))
    return rows.groupBy("order_date", "stock_group_id").agg(F.sum("quantity").cast("bigint").alias("quantity"))
