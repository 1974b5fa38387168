"""Reading the raw warehouse extracts.

Each extract is one Parquet table ``<source_dir>/<name>.parquet``.  Readers
return DataFrames with only the requested columns so that the scan prunes
columns and Catalyst can push filters into the Parquet reader.

The header and line extracts contain re-extracted copies: rows equal in
``order_id`` (headers) or ``order_line_id`` (lines) are identical in every
column, so keeping any one copy is exact.  ``dropDuplicates`` on the key plans a
hash aggregate keyed on that id, which spreads evenly because ids are nearly
unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_HEADER_COLUMNS = (
    "order_id", "customer_id", "salesperson_person_id", "order_date",
    "expected_delivery_date", "customer_purchase_order_number",
    "is_undersupply_backordered", "comments", "picking_completed_when",
    "last_edited_when",
)

ORDER_LINE_COLUMNS = (
    "order_line_id", "order_id", "stock_item_id", "description", "package_type_id",
    "quantity", "unit_price", "tax_rate", "picked_quantity",
    "picking_completed_when", "last_edited_when",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def order_headers(spark: SparkSession, source_dir: str, *columns: str, where=None) -> DataFrame:
    """Distinct order headers (one row per ``order_id``) with the given columns.

    ``where`` is applied before de-duplication so that it reaches the Parquet
    scan; a filter placed after ``dropDuplicates`` cannot be pushed below it.
    """
    cols = ["order_id"] + [c for c in columns if c != "order_id"]
    raw = read_table(spark, source_dir, "order_headers")
    if where is not None:
        raw = raw.where(where)
    return raw.select(*cols).dropDuplicates(["order_id"])


def order_lines(spark: SparkSession, source_dir: str, *columns: str, orders: DataFrame | None = None) -> DataFrame:
    """Distinct order lines (one row per ``order_line_id``) with the given columns.

    ``orders`` (a DataFrame with ``order_id``) restricts the lines to those
    orders with a semi join before de-duplication, so a one-day load does not
    shuffle the whole line extract.
    """
    cols = ["order_line_id"] + [c for c in columns if c != "order_line_id"]
    raw = read_table(spark, source_dir, "order_lines")
    if orders is not None:
        raw = raw.join(orders.select("order_id"), "order_id", "left_semi")
    return raw.select(*cols).dropDuplicates(["order_line_id"])


def headered_lines(spark: SparkSession, source_dir: str, line_columns, header_columns,
                   header_where=None) -> DataFrame:
    """Distinct lines whose order has a header, with header columns attached.

    ``header_where`` filters the header scan (pushed into Parquet) before the
    headers are de-duplicated.  The join on ``order_id`` is a shuffle join at
    scale; adaptive execution splits a partition if one order holds a
    disproportionate share of lines.
    """
    lines = order_lines(spark, source_dir, "order_id", *line_columns)
    headers = order_headers(spark, source_dir, *header_columns, where=header_where)
    return lines.join(headers, "order_id", "inner")


def stock_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stock_groups").select("stock_group_id", "stock_group_name")


def bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stock_item_groups").select(
        "stock_item_stock_group_id", "stock_item_id", "stock_group_id")
