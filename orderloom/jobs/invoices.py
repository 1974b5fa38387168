"""Invoice and order documents, and the confirmed-delivery load.

The delivery load serialises a day's invoice lines to JSON and reads them
back into ``(id, date, value)`` rows of ``ods_confirmed_delivery_json``.  The
day's document is written as JSON Lines -- one object per line, many files --
so no single row, task or the driver has to hold a whole day.

Invoice and order documents hold the header's columns and a nested, ordered
array of its lines; they are folded per invoice (or order), a shuffle on that
key, and joined back to their header on the same key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.functions.broadcast import bounded_broadcast
from orderloom.operators.documents import decimal_text, nested_documents
from orderloom.operators.totals import line_amount
from orderloom.plans.warehouse import Warehouse
from orderloom.session import cut_lineage, run_id
from orderloom.sources.extracts import (ORDER_HEADER_COLUMNS, ORDER_LINE_COLUMNS, order_headers, order_lines,
                                        read_table)

# Default day of the delivery load, and the customer whose delivery days are backfilled.
DELIVERY_LOAD_DAY = "2013-01-01"
DELIVERY_CUSTOMER = 1

DELIVERY_SCHEMA = "id bigint, date timestamp_ntz, value string"
LINE_DOCUMENT_SCHEMA = "id bigint, date string, value decimal(38,2)"


def delivery_target(warehouse: Warehouse, name: str = "ods_confirmed_delivery_json"):
    return warehouse.table(name, DELIVERY_SCHEMA)


def _day_lines(spark: SparkSession, source_dir: str, invoice_days: DataFrame | None, day=None) -> DataFrame:
    invoices = read_table(spark, source_dir, "invoices").select("invoice_id", "invoice_date")
    if day is not None:
        invoices = invoices.where(F.col("invoice_date") == F.lit(dt.date.fromisoformat(str(day))))
    if invoice_days is not None:
        invoices = invoices.join(bounded_broadcast(invoice_days), "invoice_date", "left_semi")
    lines = read_table(spark, source_dir, "invoice_lines").select("invoice_id", "quantity", "unit_price")
    return lines.join(invoices, "invoice_id", "inner")


def lines_through_json(lines: DataFrame, document_dir: str) -> DataFrame:
    """Serialise invoice lines as a JSON Lines document, then read it back typed.

    Amounts travel as exact JSON numbers and come back as ``decimal(38,2)``,
    so the text rendered afterwards equals the exact product.
    """
    doc = lines.select(F.to_json(F.struct(
        F.col("invoice_id").alias("id"),
        F.date_format("invoice_date", "yyyy-MM-dd").alias("date"),
        line_amount().cast("decimal(38,2)").alias("value"))).alias("value"))
    doc.write.mode("errorifexists").text(document_dir)
    parsed = lines.sparkSession.read.schema(LINE_DOCUMENT_SCHEMA).json(document_dir)
    return parsed.select(
        "id",
        F.to_date("date").cast("timestamp_ntz").alias("date"),
        decimal_text(F.col("value")).alias("value"))


def _load_delivery_rows(spark, source_dir, warehouse, purpose, invoice_days=None, day=None) -> DataFrame:
    wh = warehouse or Warehouse.for_run(spark, purpose)
    target = delivery_target(wh)
    target.ensure()
    rows = lines_through_json(_day_lines(spark, source_dir, invoice_days, day), f"{wh.root}/documents/{purpose}-{run_id()}")
    target.append(rows)
    return target.read()


def invoice_json_load(spark: SparkSession, source_dir: str, day: str = DELIVERY_LOAD_DAY,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """One day's invoice lines through JSON into ``(id, date, value)`` rows, appended."""
    return _load_delivery_rows(spark, source_dir, warehouse, "invoice-json-load", day=day)


def delivery_days(spark: SparkSession, source_dir: str, customer_id: int = DELIVERY_CUSTOMER) -> DataFrame:
    """Distinct calendar days on which the customer had a confirmed delivery."""
    invoices = read_table(spark, source_dir, "invoices")
    return invoices.where((F.col("customer_id") == customer_id) & F.col("confirmed_delivery_time").isNotNull()) \
        .select(F.to_date("confirmed_delivery_time").alias("invoice_date")).distinct()


def customer_delivery_invoice_load(spark: SparkSession, source_dir: str, customer_id: int = DELIVERY_CUSTOMER,
                                   warehouse: Warehouse | None = None) -> DataFrame:
    """The one-day delivery load for every day the customer received a delivery, each day once,
    in one pass rather than one job per day."""
    days = delivery_days(spark, source_dir, customer_id)
    return _load_delivery_rows(spark, source_dir, warehouse, "customer-delivery-invoice-load", invoice_days=days)


def all_delivery_rows(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """The rows of the delivery load for every invoice day, in one pass."""
    return lines_through_json(_day_lines(spark, source_dir, None), f"{warehouse.root}/documents/all-days-{run_id()}")


def invoice_document_rows(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """``(id, date, value)``: one JSON document per invoice with its ordered lines."""
    docs = nested_documents(invoices, lines, "invoice_id", "invoice_line_id")
    dates = invoices.select("invoice_id", F.col("invoice_date").cast("timestamp_ntz").alias("date"))
    return docs.join(dates, "invoice_id").select(F.col("invoice_id").alias("id"), "date", "value")


def _documents_job(spark, source_dir, warehouse, purpose, invoices) -> DataFrame:
    lines = read_table(spark, source_dir, "invoice_lines")
    lines = lines.join(invoices.select("invoice_id"), "invoice_id", "left_semi")
    wh = warehouse or Warehouse.for_run(spark, purpose)
    target = delivery_target(wh)
    target.append(invoice_document_rows(invoices, lines))
    return target.read()


def invoice_documents(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One JSON document per invoice (all header columns, nested lines), appended."""
    invoices = read_table(spark, source_dir, "invoices")
    return _documents_job(spark, source_dir, warehouse, "invoice-documents", invoices)


def delivery_date_backfill(spark: SparkSession, source_dir: str, customer_id: int = DELIVERY_CUSTOMER,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Documents of every invoice delivered on a day the customer had a delivery."""
    days = delivery_days(spark, source_dir, customer_id).withColumnRenamed("invoice_date", "_delivery_day")
    invoices = read_table(spark, source_dir, "invoices")
    invoices = invoices.withColumn("_delivery_day", F.to_date("confirmed_delivery_time")) \
        .join(bounded_broadcast(days), "_delivery_day", "left_semi").drop("_delivery_day")
    return _documents_job(spark, source_dir, warehouse, "delivery-date-backfill", invoices)


# Element types of a parsed invoice document, as in the source tables.
INVOICE_DOCUMENT_SCHEMA = (
    "invoice_id bigint, invoice_date date, customer_id bigint, "
    "lines array<struct<invoice_line_id: bigint, stock_item_id: bigint, description: string, quantity: int, "
    "unit_price: decimal(18,2), extended_price: decimal(18,2)>>")


def shred_invoice_documents(documents: DataFrame) -> DataFrame:
    """Typed line rows from invoice documents; a left-out key gives null."""
    doc = F.from_json("value", INVOICE_DOCUMENT_SCHEMA)
    return documents.select(doc.alias("d")).select(
        "d.invoice_id", "d.invoice_date", "d.customer_id", F.explode("d.lines").alias("l")).select(
        "invoice_id", "invoice_date", "customer_id", "l.invoice_line_id", "l.stock_item_id", "l.description",
        "l.quantity", "l.unit_price", "l.extended_price")


def invoice_document_shred(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every invoice's document, then parse the documents back into typed line rows."""
    invoices = read_table(spark, source_dir, "invoices")
    lines = read_table(spark, source_dir, "invoice_lines")
    documents = cut_lineage(invoice_document_rows(invoices, lines))
    return shred_invoice_documents(documents)


def order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One JSON document per order (header columns, nested distinct lines)."""
    headers = order_headers(spark, source_dir, *ORDER_HEADER_COLUMNS)
    lines = order_lines(spark, source_dir, *ORDER_LINE_COLUMNS)
    lines = lines.join(headers.select("order_id"), "order_id", "left_semi")
    docs = nested_documents(headers, lines, "order_id", "order_line_id")
    return docs.join(headers.select("order_id", F.col("order_date").cast("timestamp_ntz").alias("date")), "order_id") \
        .select(F.col("order_id").alias("id"), "date", "value")


def delivery_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery method and invoice month, how many invoices were delivered by the date promised for their order.

    Every invoice counts once, in exactly one of ``undelivered``, ``on_time``,
    ``late`` and ``no_promise`` (no known order, or none with a date).
    """
    invoices = read_table(spark, source_dir, "invoices").select(
        "delivery_method_id", F.trunc("invoice_date", "month").alias("invoice_month"), "order_id",
        F.to_date("confirmed_delivery_time").alias("delivered"))
    promises = order_headers(spark, source_dir, "expected_delivery_date")
    delivered, promised = F.col("delivered"), F.col("expected_delivery_date")
    return invoices.join(promises, "order_id", "left").groupBy("delivery_method_id", "invoice_month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(delivered.isNull()).alias("undelivered"),
        F.count_if(delivered <= promised).alias("on_time"),
        F.count_if(delivered > promised).alias("late"),
        F.count_if(delivered.isNotNull() & promised.isNull()).alias("no_promise"))
