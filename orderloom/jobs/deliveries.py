"""Reports on orders from placing to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderloom.operators.totals import order_totals
from orderloom.sources.extracts import order_headers, order_lines, read_table


def undelivered_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day, number and value of the orders that had been placed but not delivered.

    An order is delivered on the latest day among its invoices, once all of them
    are confirmed.  Orders are summed by the day on which they enter and leave the
    backlog; a running sum over the days, a few hundred rows a year, gives the rest.
    """
    orders = order_totals(order_headers(spark, source_dir, "order_date"), order_lines(spark, source_dir, "order_id", "quantity", "unit_price"))
    invoices = read_table(spark, source_dir, "invoices").where("order_id is not null").groupBy("order_id").agg(
        F.when(F.count("*") == F.count("confirmed_delivery_time"), F.to_date(F.max("confirmed_delivery_time"))).alias("delivered"))
    known = orders.join(invoices, "order_id", "left")
    moves = F.array(F.struct(F.col("order_date").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.greatest("delivered", "order_date").alias("day"), F.when(F.col("delivered").isNotNull(), -1).otherwise(0).alias("sign")))
    steps = known.select("amount", F.explode(moves).alias("m")).groupBy("m.day").agg(
        F.sum("m.sign").alias("orders"), F.sum(F.col("amount") * F.col("m.sign")).alias("amount"))
    span = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.join(steps, "day", "left").select(
        F.col("day").alias("backlog_date"), F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("open_orders"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("decimal(38,2)").alias("open_amount"))
    return running
