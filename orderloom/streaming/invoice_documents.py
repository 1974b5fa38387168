"""Per-invoice JSON documents maintained while invoices and their lines stream in.

Invoices and lines are unioned into one event stream keyed by ``invoice_id``;
Spark's state store keeps, per invoice, its latest header row and the lines
seen so far.  Every micro-batch emits the full current state of the invoices
it touched; those with a header are rendered like the batch documents and
written with the micro-batch, and readers take the newest version.  Lines that
arrive before their invoice wait in state until it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from orderloom.operators.documents import JSON_OPTIONS, iso_timestamp
from orderloom.plans.warehouse import Warehouse
from orderloom.streaming.sinks import CurrentRows

INVOICE_SCHEMA = ("invoice_id bigint, customer_id bigint, order_id bigint, delivery_method_id int, "
                  "invoice_date date, customer_purchase_order_number string, is_credit_note boolean, "
                  "delivery_instructions string, total_dry_items int, total_chiller_items int, "
                  "confirmed_delivery_time timestamp_ntz, confirmed_received_by string, "
                  "last_edited_when timestamp_ntz")
LINE_SCHEMA = ("invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, description string, "
               "package_type_id int, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), "
               "tax_amount decimal(18,2), line_profit decimal(18,2), extended_price decimal(18,2), "
               "last_edited_when timestamp_ntz")
TARGET_SCHEMA = "id bigint, date timestamp_ntz, value string"
TARGET_NAME = "ods_confirmed_delivery_json_live"



def header_type() -> StructType:
    return StructType.fromDDL(INVOICE_SCHEMA)


def line_type() -> StructType:
    """A line inside a document: every line column but the invoice id; sorts on invoice_line_id (first)."""
    return StructType([f for f in StructType.fromDDL(LINE_SCHEMA).fields if f.name != "invoice_id"])


def _jsonable(value, field):
    return iso_timestamp(value) if field.dataType.typeName().startswith("timestamp") else value


def invoice_state(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    header_t, line_t = header_type(), line_type()
    header = F.struct(*[F.col(f.name) for f in header_t.fields])
    line = F.struct(*[F.col(f.name) for f in line_t.fields])
    h = invoices.select("invoice_id", header.alias("header"), F.col("last_edited_when").alias("header_time"),
                        F.lit(None).cast(line_t).alias("line"))
    l = lines.select("invoice_id", F.lit(None).cast(header_t).alias("header"),
                     F.lit(None).cast("timestamp_ntz").alias("header_time"), line.alias("line"))
    return h.unionByName(l).groupBy("invoice_id").agg(
        F.max_by("header", "header_time").alias("header"),
        F.collect_list("line").alias("lines"))


def render(state: DataFrame) -> DataFrame:
    """``(id, date, value)`` from an invoice's header struct and collected lines."""
    header_t, line_t = header_type(), line_type()
    kids = F.array_sort(F.array_distinct(F.transform("lines", lambda x: F.struct(
        *[_jsonable(x[f.name], f).alias(f.name) for f in line_t.fields]))))
    head = [_jsonable(F.col("header")[f.name], f).alias(f.name) for f in header_t.fields]
    obj = F.struct(*head, kids.alias("lines"))
    return state.select(F.col("invoice_id").alias("id"),
                        F.col("header.invoice_date").cast("timestamp_ntz").alias("date"),
                        F.to_json(obj, JSON_OPTIONS).alias("value"))


def current_documents(warehouse: Warehouse) -> CurrentRows:
    return CurrentRows(warehouse, TARGET_NAME, TARGET_SCHEMA, "id")


def start(spark: SparkSession, invoices_dir: str, lines_dir: str, warehouse: Warehouse, checkpoint: str,
          files_per_trigger: int = 1000):
    target = current_documents(warehouse)
    inv = spark.readStream.schema(INVOICE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger) \
        .parquet(invoices_dir)
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(lines_dir)
    state = invoice_state(inv, lines)

    def apply(batch: DataFrame, batch_id: int) -> None:
        target.write(render(batch.where(F.col("header").isNotNull())), batch_id)

    return (state.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def result(warehouse: Warehouse) -> DataFrame:
    return current_documents(warehouse).read()
