"""Approximate and statistical reports over ordered quantities and order totals.

Both approximations use mergeable sketches, so they aggregate partially on
the map side and a hot key never lands whole in one task:

* distinct customers per (year, group): an HLL sketch per (year, item) is
  built from the lines, the sketches meet the item-to-group bridge (one small
  row per year and item), and are unioned per (year, group);
* order total percentiles per year: Spark's Greenwald-Khanna based
  ``percentile_approx`` with a rank error of ``1/accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.functions.broadcast import bounded_broadcast
from orderloom.operators.links import bridge_pairs, item_period_sums
from orderloom.operators.totals import line_amount
from orderloom.sources.extracts import bridge, headered_lines, order_headers, order_lines, stock_groups

# log2 of the HLL sketch's bucket count: relative standard error about 0.8%,
# so a 5% bound is several standard errors wide.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
TREND_FIRST_YEAR = 2013
TREND_LAST_YEAR = 2017
TREND_FORECAST_YEAR = 2018


def approx_distinct_customers_by_group_year(spark: SparkSession, source_dir: str,
                                            lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers per order year and known stock group."""
    lines = headered_lines(spark, source_dir, ["stock_item_id"], ["order_date", "customer_id"]) \
        .withColumn("order_year", F.year("order_date"))
    sketches = lines.groupBy("order_year", "stock_item_id").agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"))
    groups = bounded_broadcast(stock_groups(spark, source_dir))
    pairs = bridge_pairs(bridge(spark, source_dir)).join(groups, "stock_group_id", "inner")
    linked = sketches.join(pairs, "stock_item_id", "inner")
    return linked.groupBy("order_year", "stock_group_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("approx_customers")) \
        .select(F.col("order_year").cast("int"), "stock_group_name", "approx_customers")


def order_total_percentiles(spark: SparkSession, source_dir: str,
                            accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per order year: orders with a priced line, and approximate p50, p90, p99 of their totals."""
    lines = order_lines(spark, source_dir, "order_id", "quantity", "unit_price") \
        .where(F.col("unit_price").isNotNull())
    totals = lines.groupBy("order_id").agg(F.sum(line_amount()).alias("total"))
    headers = order_headers(spark, source_dir, "order_date")
    per_order = totals.join(headers, "order_id", "inner").withColumn("order_year", F.year("order_date"))
    qs = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    out = per_order.groupBy("order_year").agg(F.count(F.lit(1)).alias("orders"), qs.alias("p"))
    return out.select(F.col("order_year").cast("int"), "orders",
                      *[F.col("p")[i].cast("decimal(38,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def group_quantity_trend(spark: SparkSession, source_dir: str, first_year: int = TREND_FIRST_YEAR,
                         last_year: int = TREND_LAST_YEAR, forecast_year: int = TREND_FORECAST_YEAR) -> DataFrame:
    """Least-squares line of yearly quantity per stock group, and its projection.

    Quantities per (group, year) are pivoted into one row per group with a
    zero for missing years, and the fit is the closed form over those few
    columns -- no cross join of groups and years.
    """
    years = list(range(first_year, last_year + 1))
    where = (F.col("order_date") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1))) & \
            (F.col("order_date") < F.make_date(F.lit(last_year + 1), F.lit(1), F.lit(1)))
    lines = headered_lines(spark, source_dir, ["stock_item_id", "quantity"], ["order_date"], header_where=where) \
        .withColumn("order_year", F.year("order_date"))
    sums = item_period_sums(lines, ["order_year"])
    linked = sums.join(bridge_pairs(bridge(spark, source_dir)), "stock_item_id", "inner")
    per_group = linked.groupBy("stock_group_id").agg(*[
        F.sum(F.when(F.col("order_year") == y, F.col("quantity") * F.col("bridge_rows")).otherwise(0))
        .cast("double").alias(f"q{y}") for y in years])
    groups = stock_groups(spark, source_dir)
    table = groups.join(per_group, "stock_group_id", "left")
    q = {y: F.coalesce(F.col(f"q{y}"), F.lit(0.0)) for y in years}
    n = len(years)
    x_mean = sum(years) / n
    sxx = sum((y - x_mean) ** 2 for y in years)
    mean = sum(q.values()) / F.lit(float(n))
    slope = sum((y - x_mean) * q[y] for y in years) / F.lit(sxx)
    intercept = mean - slope * F.lit(x_mean)
    ss_tot = sum((q[y] - mean) * (q[y] - mean) for y in years)
    # residuals around the fitted line written about the mean year, which avoids
    # cancellation against the (large) intercept
    ss_res = sum((q[y] - (mean + slope * F.lit(y - x_mean))) ** 2 for y in years)
    r2 = F.when(ss_tot > 0, F.lit(1.0) - ss_res / ss_tot)
    return table.select(
        "stock_group_id", "stock_group_name",
        slope.alias("slope"), intercept.alias("intercept"),
        (mean + slope * F.lit(forecast_year - x_mean)).alias(f"forecast_{forecast_year}"),
        r2.alias("r_squared"))
