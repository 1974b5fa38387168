"""Per-order totals kept current while headers and lines stream in.

Headers and lines are unioned into one event stream keyed by ``order_id`` and
aggregated with Spark's state store: header fields (``max`` is idempotent for
repeated copies), the count of distinct lines and their exact amount.  Line
copies are removed by their id, however late a line lands.  Each micro-batch
emits the full current aggregate of every order it touched; orders whose header
has not arrived are held in state and not written.

The state holds one row per order and per line id ever seen; use the RocksDB
state store provider at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.operators.totals import line_amount
from orderloom.plans.warehouse import Warehouse
from orderloom.streaming.sinks import CurrentRows

HEADER_SCHEMA = ("order_id bigint, customer_id bigint, salesperson_person_id bigint, order_date date, "
                 "expected_delivery_date date, customer_purchase_order_number string, "
                 "is_undersupply_backordered boolean, comments string, picking_completed_when timestamp_ntz, "
                 "last_edited_when timestamp_ntz")
LINE_SCHEMA = ("order_line_id bigint, order_id bigint, stock_item_id bigint, description string, "
               "package_type_id int, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
               "picked_quantity int, picking_completed_when timestamp_ntz, last_edited_when timestamp_ntz")
TARGET_SCHEMA = ("order_id bigint, order_date date, customer_id bigint, line_count bigint, "
                 "order_total decimal(38,2)")


def event_time(column: str):
    """Arrival time as an event-time column (watermarks need a zoned timestamp; the
    session time zone is used consistently for every comparison)."""
    return F.col(column).cast("timestamp")


def order_events(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One event stream: header events carry the header fields, line events an amount."""
    lines = lines.dropDuplicates(["order_line_id"])
    h = headers.select("order_id", "order_date", "customer_id", F.lit(1).alias("is_header"),
                       F.lit(None).cast("bigint").alias("order_line_id"),
                       F.lit(None).cast("decimal(38,2)").alias("amount"))
    l = lines.select("order_id", F.lit(None).cast("date").alias("order_date"),
                     F.lit(None).cast("bigint").alias("customer_id"), F.lit(0).alias("is_header"),
                     "order_line_id", line_amount().cast("decimal(38,2)").alias("amount"))
    return h.unionByName(l)


def running_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("order_id").agg(
        F.max("order_date").alias("order_date"),
        F.max("customer_id").alias("customer_id"),
        F.max("is_header").alias("has_header"),
        F.count("order_line_id").alias("line_count"),
        F.sum("amount").alias("order_total"),
    )


def current_totals(warehouse: Warehouse) -> CurrentRows:
    return CurrentRows(warehouse, "ods_order_totals_live", TARGET_SCHEMA, "order_id")


def start(spark: SparkSession, headers_dir: str, lines_dir: str, warehouse: Warehouse, checkpoint: str,
          files_per_trigger: int = 1000):
    """Start the stream with ``availableNow``: process what has landed, then stop."""
    target = current_totals(warehouse)
    headers = spark.readStream.schema(HEADER_SCHEMA).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(headers_dir)
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(lines_dir)
    totals = running_totals(order_events(headers, lines))

    def apply(batch: DataFrame, batch_id: int) -> None:
        target.write(batch.where(F.col("has_header") == 1).drop("has_header"), batch_id)

    return (totals.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def result(warehouse: Warehouse) -> DataFrame:
    return current_totals(warehouse).read()
