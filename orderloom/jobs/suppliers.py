"""What the purchase order feed tells about suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderloom.functions import convert as C
from orderloom.jobs.feed import accepted_records, checked_records
from orderloom.operators.catalogue import ITEM_KEY, trimmed, with_item_key
from orderloom.operators.purchasing import feed_item_columns

TERMS = ["unit_price", "lead_time_days", "quantity_per_outer", "tax_rate"]


def supplier_terms_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per item of a supplier, its price, lead time, pack size and tax rate, and from when to when they applied.

    The last record received for an item and order date decides that date, which
    leaves at most one row per day for the windows below.  A period lasts until the
    day before the terms change; the latest one is open.
    """
    _, checked = checked_records(spark, source_dir)
    rows = accepted_records(checked).select(
        F.struct("received_at", "doc_id", "record_index").alias("received"), C.to_date(F.col("OrderDate"))[0].alias("order_date"),
        trimmed(C.to_text(F.col("StockItemName"), strings_only=True)[0]).alias("stock_item_name"), *feed_item_columns())
    keyed = with_item_key(rows, F.col("stock_item_name"), F.col("supplier_id")).where(F.col(ITEM_KEY[0]).isNotNull() & F.col("order_date").isNotNull())
    daily = keyed.groupBy(*ITEM_KEY, "order_date").agg(F.max_by(F.struct("supplier_id", "stock_item_name", F.struct(*TERMS).alias("terms")), "received").alias("r")) \
        .select(*ITEM_KEY, "order_date", "r.*")
    dates = Window.partitionBy(*ITEM_KEY).orderBy("order_date")
    before = F.lag("terms").over(dates)
    starts = daily.withColumn("changed", before.isNull() | ~before.eqNullSafe(F.col("terms"))).where("changed")
    return starts.select("supplier_id", "stock_item_name", "terms.*", F.col("order_date").alias("valid_from"),
                         F.date_sub(F.lead("order_date").over(dates), 1).alias("valid_to"))
