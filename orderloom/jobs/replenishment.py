"""What purchasing needs to know before it reorders stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderloom.functions.broadcast import bounded_broadcast
from orderloom.session import cut_lineage
from orderloom.sources.extracts import headered_lines, read_table

#: Pairs of items, repeated ones included, that one task counts, about.
PAIRS_PER_TASK = 2_000_000


def demand_within(daily: DataFrame, items: DataFrame) -> DataFrame:
    """For each item and day with orders, the quantity of the ``lead_days`` days that end on it.

    ``daily`` has one quantity per item and day, so an item's window holds at most
    two rows per calendar day, whatever the number of its lines.  The width differs
    per item, which a window frame can't express: each quantity is instead
    taken back when its days are over, and a running sum gives the demand.
    """
    wide = daily.join(items, "stock_item_id")

    def step(day, quantity, ordered):
        return F.struct(day.alias("day"), quantity.alias("step"), F.lit(ordered).alias("ordered"))

    steps = F.array(step(F.col("order_date"), F.col("quantity"), True),
                    step(F.date_add("order_date", F.col("lead_days")), -F.col("quantity"), False))
    per_day = wide.select("stock_item_id", "lead_days", F.explode(steps).alias("s")).groupBy("stock_item_id", "lead_days", "s.day").agg(
        F.sum("s.step").alias("step"), F.max("s.ordered").alias("ordered"))
    running = Window.partitionBy("stock_item_id", "lead_days").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("demand", F.sum("step").over(running)).where("ordered").select("stock_item_id", "lead_days", "day", "demand")


def lead_time_peak_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stock item, the most that customers ordered within one supplier lead time, and the day that completed it."""
    items = read_table(spark, source_dir, "stock_items").select("stock_item_id", "lead_time_days") \
        .withColumn("lead_days", F.greatest("lead_time_days", F.lit(1)))
    lines = headered_lines(spark, source_dir, ["stock_item_id", "quantity"], ["order_date"])
    daily = lines.groupBy("stock_item_id", "order_date").agg(F.sum("quantity").alias("quantity"))
    peaks = demand_within(daily, items.select("stock_item_id", "lead_days").distinct()).groupBy("stock_item_id", "lead_days").agg(
        F.min(F.struct((-F.col("demand")).alias("below"), "day")).alias("peak"))
    return items.join(peaks, ["stock_item_id", "lead_days"], "left").select(
        "stock_item_id", "lead_time_days", F.coalesce(-F.col("peak.below"), F.lit(0)).cast("bigint").alias("peak_quantity"),
        F.col("peak.day").alias("peak_date"))


def items_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of stock items that an order holds together, and how much more often than chance (``lift``).

    Pairs are formed within one order only, from its distinct items, and counted
    before they are shuffled.  Orders are dealt over as many tasks as their pairs
    ask for, since a task holds a count for each pair that it meets.
    """
    lines = headered_lines(spark, source_dir, ["stock_item_id"], [])
    baskets = cut_lineage(lines.groupBy("order_id").agg(F.array_sort(F.collect_set("stock_item_id")).alias("items")))
    size = F.size("items").cast("bigint")
    sums = baskets.agg(F.count("*").alias("orders"), F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0)).cast("bigint").alias("pairs")).first()
    first = baskets.repartition(1 + sums["pairs"] // PAIRS_PER_TASK, "order_id").select("items", F.posexplode("items").alias("place", "item_a"))
    pairs = (first.select("item_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count("*").alias("orders_both")))
    counts = bounded_broadcast(baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("orders")))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    lift = (F.col("orders_both") * sums["orders"]).cast("double") / (F.col("orders_a") * F.col("orders_b")).cast("double")
    return pairs.select("item_a", "item_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))


def item_demand_forecast(spark: SparkSession, source_dir: str, first_month: str = "2018-01-01", months: int = 6,
                         history: int = 12) -> DataFrame:
    """Monthly quantity of each stock item for the months from ``first_month`` on, from orders before it.

    The forecast is the median of the item's last ``history`` months, months without
    orders included.  Half the months lie above and half below it, which makes it
    the value with the smallest absolute error, and one very large order can't move it.
    """
    start = F.lit(first_month).cast("date")
    recent = headered_lines(spark, source_dir, ["stock_item_id", "quantity"], ["order_date"],
                            header_where=(F.col("order_date") < start) & (F.col("order_date") >= F.add_months(start, -history)))
    monthly = recent.groupBy("stock_item_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("quantity"))
    per_item = monthly.groupBy("stock_item_id").agg(F.collect_list("quantity").alias("q"))
    ordered = F.array_sort(F.concat("q", F.array_repeat(F.lit(0).cast("bigint"), history - F.size("q"))))
    median = (F.element_at(ordered, (history + 1) // 2) + F.element_at(ordered, history // 2 + 1)) / F.lit(2.0)
    forecast = per_item.select("stock_item_id", F.greatest(median, F.lit(0.0)).alias("forecast_quantity"))
    items = read_table(spark, source_dir, "stock_items").select("stock_item_id")
    ahead = F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("interval 1 month")))
    return items.join(forecast, "stock_item_id", "left").select(
        "stock_item_id", ahead.alias("forecast_month"), F.coalesce("forecast_quantity", F.lit(0.0)).alias("forecast_quantity"))
