"""Quantity reports by period and stock group, and item rankings.

All reports count an order line once per ``order_line_id`` and only when its
order has a header.  The line extract is the largest table; it is shuffled
once to remove copies and once to meet the headers, after which everything is
pre-aggregated per (period, item) before touching the item-to-group bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderloom.functions.broadcast import bounded_broadcast
from orderloom.operators.documents import rows_to_rooted_json, rows_to_xml_fragment
from orderloom.operators.links import item_period_sums, link_to_groups
from orderloom.session import cut_lineage, new_run_folder
from orderloom.sources.extracts import bridge, headered_lines, stock_groups

# Pivot columns of the yearly report: the stock group names in report order.
PIVOT_GROUPS = ("T-Shirts", "USB Novelties", "Packaging Materials", "Clothing", "Novelty Items",
                "Furry Footwear", "Mugs", "Computing Novelties", "Toys")
PIVOT_FIRST_YEAR = 2013
PIVOT_LAST_YEAR = 2017
# Root key of the JSON rendering and row element of the XML rendering.
PIVOT_JSON_ROOT = "Order Summary by year 2013-2017"
PIVOT_XML_ROW = "Order Summary"


def _year_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = headered_lines(spark, source_dir, ["stock_item_id", "quantity"], ["order_date"])
    return lines.withColumn("order_year", F.year("order_date"))


def group_quantity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long form: quantity and distinct lines per order year and stock group id.

    Unknown group ids keep a null name; lines of items with no bridge row are
    reported under a null group.
    """
    sums = item_period_sums(_year_lines(spark, source_dir), ["order_year"])
    out = link_to_groups(sums, bridge(spark, source_dir), stock_groups(spark, source_dir),
                         ["order_year"], keep_unknown=True)
    return out.select(F.col("order_year").cast("int"), "stock_group_id", "stock_group_name",
                      "quantity", "lines")


def group_quantity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity per calendar month (first day) and known stock group."""
    lines = headered_lines(spark, source_dir, ["stock_item_id", "quantity"], ["order_date"]) \
        .withColumn("order_month", F.trunc("order_date", "month"))
    sums = item_period_sums(lines, ["order_month"])
    out = link_to_groups(sums, bridge(spark, source_dir), stock_groups(spark, source_dir),
                         ["order_month"], keep_unknown=False)
    return out.select("order_month", "stock_group_id", "quantity")


def _pivot_long(spark: SparkSession, source_dir: str, first_year: int, last_year: int) -> DataFrame:
    # A date range rather than year() bounds, so the filter reaches the Parquet scan.
    where = (F.col("order_date") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1))) & \
            (F.col("order_date") < F.make_date(F.lit(last_year + 1), F.lit(1), F.lit(1)))
    lines = headered_lines(spark, source_dir, ["stock_item_id", "quantity"], ["order_date"], header_where=where)
    lines = lines.withColumn("Years", F.year("order_date"))
    sums = item_period_sums(lines, ["Years"])
    return link_to_groups(sums, bridge(spark, source_dir), stock_groups(spark, source_dir),
                          ["Years"], keep_unknown=True)


def yearly_group_pivot(spark: SparkSession, source_dir: str, groups=PIVOT_GROUPS,
                       first_year: int = PIVOT_FIRST_YEAR, last_year: int = PIVOT_LAST_YEAR) -> DataFrame:
    """Years x listed stock groups, summed quantity; an empty cell is null.

    A year with lines but none in a listed group still gets a row.  The pivot
    input is already one row per (year, group), so the pivot itself moves
    only a handful of rows.
    """
    long = _pivot_long(spark, source_dir, first_year, last_year)
    wide = long.groupBy("Years").pivot("stock_group_name", list(groups)).agg(F.sum("quantity"))
    return wide.select(F.col("Years").cast("int"), *[F.col(f"`{g}`").cast("bigint") for g in groups]) \
        .orderBy("Years")


def dynamic_group_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years x every known stock group reached by some line, over all years.

    Columns are discovered at run time from the known groups that the bridge
    uses, ordered by group id -- a bounded list read from the two small
    dimension tables, not from the line data.
    """
    groups = stock_groups(spark, source_dir)
    used = groups.join(bridge(spark, source_dir).select("stock_group_id").distinct(), "stock_group_id", "left_semi")
    names = list(dict.fromkeys(r["stock_group_name"] for r in used.orderBy("stock_group_id").collect()))
    sums = item_period_sums(_year_lines(spark, source_dir), ["order_year"])
    long = link_to_groups(sums, bridge(spark, source_dir), groups, ["order_year"], keep_unknown=True)
    wide = long.groupBy("order_year").pivot("stock_group_name", names).agg(F.sum("quantity"))
    return wide.select(F.col("order_year").cast("int"), *[F.col(f"`{n}`").cast("bigint") for n in names]) \
        .orderBy("order_year")


def top_items_by_year(spark: SparkSession, source_dir: str, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` items with the largest ordered quantity per order year.

    Ranking runs in two steps so that no task sorts a whole year: the top ``k``
    of each hash bucket of items first, then the top ``k`` of those.  Ties go
    to the smaller ``stock_item_id``.
    """
    sums = item_period_sums(_year_lines(spark, source_dir), ["order_year"])
    order = [F.col("quantity").desc(), F.col("stock_item_id").asc()]
    bucket = F.pmod(F.xxhash64("stock_item_id"), F.lit(buckets))
    local = sums.withColumn("bucket", bucket) \
        .withColumn("r", F.row_number().over(Window.partitionBy("order_year", "bucket").orderBy(*order))) \
        .where(F.col("r") <= k)
    ranked = local.withColumn("item_rank", F.row_number().over(Window.partitionBy("order_year").orderBy(*order))) \
        .where(F.col("item_rank") <= k)
    return ranked.select(F.col("order_year").cast("int"), F.col("item_rank").cast("int"),
                         "stock_item_id", F.col("quantity").cast("bigint"))


def ungrouped_item_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered items with no bridge row to a known group: lines and quantity per item."""
    lines = headered_lines(spark, source_dir, ["stock_item_id", "quantity"], [])
    per_item = lines.groupBy("stock_item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"))
    known = bridge(spark, source_dir).join(
        bounded_broadcast(stock_groups(spark, source_dir).select("stock_group_id")), "stock_group_id", "left_semi")
    return per_item.join(known.select("stock_item_id"), "stock_item_id", "left_anti") \
        .select("stock_item_id", F.col("lines").cast("bigint"), "quantity")


def _save_document(doc: DataFrame, output_dir: str) -> DataFrame:
    """Write the single ``document`` row as a text file; return the saved row.

    The document is materialised once, so writing and returning it do not
    run the report twice.
    """
    doc = cut_lineage(doc)
    doc.where(F.col("document").isNotNull()).coalesce(1).write.mode("overwrite").text(output_dir)
    return doc


def pivot_json_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The yearly pivot as one rooted, compact JSON document, saved as text."""
    doc = rows_to_rooted_json(yearly_group_pivot(spark, source_dir), "Years", PIVOT_JSON_ROOT)
    return _save_document(doc, output_dir or new_run_folder(spark, "pivot-json"))


def pivot_xml_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The yearly pivot as an XML fragment, one element per year, saved as text."""
    doc = rows_to_xml_fragment(yearly_group_pivot(spark, source_dir), "Years", PIVOT_XML_ROW)
    return _save_document(doc, output_dir or new_run_folder(spark, "pivot-xml"))
