"""Order jobs: daily totals loads, load checks and order extract quality reports.

The load jobs reproduce the business's daily order totals procedure: one day's
orders are totalled and stored, all or nothing, in ``ods_orders``.  Each job
creates a fresh catalog database under the shared folder unless a
``warehouse`` is passed, and returns the target as it stands afterwards.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.operators.totals import changed_totals, line_amount, order_totals, out_of_int_range
from orderloom.plans import loads
from orderloom.plans.warehouse import Warehouse
from orderloom.session import cut_lineage, run_id
from orderloom.sources.extracts import (ORDER_HEADER_COLUMNS, ORDER_LINE_COLUMNS, order_headers,
                                        order_lines, read_table)

log = logging.getLogger(__name__)

# Days loaded by default: New Year's Day 2016 and 2016-02-02 to 2016-02-05.
BUSINESS_DAYS = ("2016-01-01", "2016-02-02", "2016-02-03", "2016-02-04", "2016-02-05")
# Calls of the append-only load: the repeated day appends its totals again.
APPEND_CALLS = ("2016-01-01", "2016-02-02", "2016-02-02", "2016-02-05")


def _daily(spark, source_dir, day, missing, warehouse):
    wh = warehouse or Warehouse.for_run(spark, "daily-order-load")
    target = loads.daily_target(wh)
    loads.daily_load(spark, source_dir, target, day, missing=missing)
    return target.read().select(*loads.ORDER_TOTALS_COLUMNS)


def daily_order_load(spark: SparkSession, source_dir: str, day: str = BUSINESS_DAYS[0],
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Strict one-day load: any order without a priced line or with a total
    outside ``int`` fails the whole day; ``LoadError`` says why and nothing is written."""
    return _daily(spark, source_dir, day, "error", warehouse)


def daily_order_load_lenient(spark: SparkSession, source_dir: str, day: str = BUSINESS_DAYS[0],
                             warehouse: Warehouse | None = None) -> DataFrame:
    """One-day load storing orders without a priced line with total 0."""
    return _daily(spark, source_dir, day, "zero", warehouse)


def daily_order_load_append(spark: SparkSession, source_dir: str, calls=APPEND_CALLS,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """The daily load without a repeated-day guard: each call appends its day again.

    Each call is still all or nothing; a failed call is reported and the next
    call runs.
    """
    wh = warehouse or Warehouse.for_run(spark, "daily-order-load-append")
    target = loads.daily_target(wh)
    for day in calls:
        try:
            loads.daily_load(spark, source_dir, target, day, missing="error", on_existing="append")
        except loads.LoadError as err:
            log.error("append load call failed, nothing added: %s", err)
    return target.read().select(*loads.ORDER_TOTALS_COLUMNS)


def multi_date_order_load(spark: SparkSession, source_dir: str, days=BUSINESS_DAYS,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Strict loads of several days as independent units, with a status per day.

    The statuses go to ``ods_order_load_status``; the result is the target.
    """
    wh = warehouse or Warehouse.for_run(spark, "multi-date-order-load")
    target = loads.daily_target(wh)
    loads.load_days(spark, source_dir, target, days, missing="error", on_existing="error",
                    status_table=loads.status_target(wh), run_id=run_id())
    return target.read().select(*loads.ORDER_TOTALS_COLUMNS)


def order_totals_backfill(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every order day in history as its own strict load, in one pass."""
    wh = warehouse or Warehouse.for_run(spark, "order-totals-backfill")
    target = loads.daily_target(wh)
    loads.load_days(spark, source_dir, target, None, missing="error", on_existing="skip",
                    status_table=loads.status_target(wh), run_id=run_id())
    return target.read().select(*loads.ORDER_TOTALS_COLUMNS)


def order_target_upkeep(spark: SparkSession, source_dir: str, day: str = BUSINESS_DAYS[2],
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Bring the whole history up to date in one target: load the days it lacks, purge those
    before ``day``, and replace ``day`` and the seven days after it.

    Purge and replacement are one unit; ``LoadError`` leaves the target as the
    loads made it.  Repeating the refresh changes nothing.
    """
    wh = warehouse or Warehouse.for_run(spark, "order-target-upkeep")
    target = loads.daily_target(wh)
    loads.load_days(spark, source_dir, target, None, missing="error", on_existing="skip",
                    status_table=loads.status_target(wh), run_id=run_id())
    loads.refresh_window(spark, source_dir, target, day, overlap="replace")
    return target.read().select(*loads.ORDER_TOTALS_COLUMNS)


def order_total_restatement(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Orders whose total changed after their day was loaded; reloads exactly the days of these orders.

    Each day is replaced whole, or kept if its new totals can't be stored.  No other
    day of the target is touched.
    """
    wh = warehouse or Warehouse.for_run(spark, "order-total-restatement")
    lines = order_lines(spark, source_dir, "order_id", "quantity", "unit_price", "last_edited_when")
    changed = cut_lineage(changed_totals(order_headers(spark, source_dir, "order_date"), lines))
    loads.reload_days(spark, source_dir, loads.daily_target(wh), changed)
    return changed


def order_load_precheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: would a strict daily load succeed?  Writes nothing."""
    headers = order_headers(spark, source_dir, "order_date")
    lines = order_lines(spark, source_dir, "order_id", "quantity", "unit_price")
    t = order_totals(headers, lines)
    return t.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("orders_without_total"),
        F.count(F.when(out_of_int_range(), 1)).alias("orders_out_of_range"),
    ).withColumn("would_load", (F.col("orders_without_total") == 0) & (F.col("orders_out_of_range") == 0))


def daily_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: orders, orders without lines, lines, quantity and exact value."""
    headers = order_headers(spark, source_dir, "order_date")
    lines = order_lines(spark, source_dir, "order_id", "quantity", "unit_price")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(line_amount()).alias("amount"),
    )
    t = headers.join(per_order, "order_id", "left")
    return t.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("lines").isNull(), 1)).alias("orders_without_lines"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )


def late_arrival_report(spark: SparkSession, source_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per order day: headers and lines that arrived more than ``late_after_days``
    days after the order day (last edited on or after order day + days + 1)."""
    headers = order_headers(spark, source_dir, "order_date", "last_edited_when") \
        .withColumn("cutoff", F.date_add("order_date", late_after_days + 1).cast("timestamp_ntz"))
    lines = order_lines(spark, source_dir, "order_id", "last_edited_when")
    per_order = lines.join(headers.select("order_id", "cutoff"), "order_id", "inner").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("last_edited_when") >= F.col("cutoff"), 1)).alias("late_lines"))
    t = headers.join(per_order, "order_id", "left")
    return t.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("last_edited_when") >= F.col("cutoff"), 1)).alias("late_orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("late_lines"), F.lit(0)).cast("bigint").alias("late_lines"),
    )


def order_line_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids that have lines but no header, with line counts and arrival range."""
    lines = order_lines(spark, source_dir, "order_id", "last_edited_when")
    headers = read_table(spark, source_dir, "order_headers").select("order_id")
    return lines.join(headers, "order_id", "left_anti").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("last_edited_when").alias("first_edited"),
        F.max("last_edited_when").alias("last_edited"),
    )


def order_header_dedupe(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish a clean copy of the header extract, one row per ``order_id``."""
    wh = warehouse or Warehouse.for_run(spark, "order-header-dedupe")
    schema = read_table(spark, source_dir, "order_headers").select(*ORDER_HEADER_COLUMNS).schema
    target = wh.table("clean_order_headers", schema)
    target.replace(order_headers(spark, source_dir, *ORDER_HEADER_COLUMNS))
    return target.read()


def order_line_dedupe(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish a clean copy of the line extract, one row per ``order_line_id``
    (lines without a header included)."""
    wh = warehouse or Warehouse.for_run(spark, "order-line-dedupe")
    schema = read_table(spark, source_dir, "order_lines").select(*ORDER_LINE_COLUMNS).schema
    target = wh.table("clean_order_lines", schema)
    target.replace(order_lines(spark, source_dir, *ORDER_LINE_COLUMNS))
    return target.read()
