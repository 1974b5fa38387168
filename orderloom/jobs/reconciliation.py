"""Order-to-invoice reconciliation: what was ordered against what was invoiced and credited.

Invoice lines are summed per invoice first (a map-side partial aggregate, so a
hot item or invoice is combined early), meet their invoice on ``invoice_id``
to learn the order and whether it is a credit note, and are then summed per
order.  Order lines are de-duplicated and summed per order.  Both sides are
one row per order when they meet the headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.sources.extracts import order_headers, order_lines, read_table


def order_invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order header: ordered, invoiced and credited quantity, and a status.

    ``invoiced_quantity`` sums lines of the order's invoices that are not
    credit notes, ``credited_quantity`` the (negative) lines of its credit
    notes; ``status`` compares their sum with the ordered quantity:
    ``not_invoiced``, ``short``, ``exact`` or ``over``.
    """
    headers = order_headers(spark, source_dir, "order_date", "customer_id")
    ordered = order_lines(spark, source_dir, "order_id", "quantity").groupBy("order_id").agg(
        F.sum("quantity").cast("bigint").alias("ordered_quantity"))
    per_invoice = read_table(spark, source_dir, "invoice_lines").groupBy("invoice_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"))
    invoices = read_table(spark, source_dir, "invoices").where(F.col("order_id").isNotNull()) \
        .select("invoice_id", "order_id", "is_credit_note")
    invoiced = invoices.join(per_invoice, "invoice_id", "left").groupBy("order_id").agg(
        F.count(F.when(~F.col("is_credit_note"), 1)).alias("invoices"),
        F.coalesce(F.sum(F.when(~F.col("is_credit_note"), F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("invoiced_quantity"),
        F.coalesce(F.sum(F.when(F.col("is_credit_note"), F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("credited_quantity"))
    out = headers.join(ordered, "order_id", "left").join(invoiced, "order_id", "left")
    ordered_q = F.coalesce(F.col("ordered_quantity"), F.lit(0)).cast("bigint")
    net = F.coalesce(F.col("invoiced_quantity"), F.lit(0)) + F.coalesce(F.col("credited_quantity"), F.lit(0))
    status = (F.when(F.coalesce(F.col("invoices"), F.lit(0)) == 0, "not_invoiced")
              .when(net < ordered_q, "short").when(net == ordered_q, "exact").otherwise("over"))
    return out.select(
        "order_id", "order_date", "customer_id", ordered_q.alias("ordered_quantity"),
        F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce(F.col("invoiced_quantity"), F.lit(0)).cast("bigint").alias("invoiced_quantity"),
        F.coalesce(F.col("credited_quantity"), F.lit(0)).cast("bigint").alias("credited_quantity"),
        status.alias("status"))
