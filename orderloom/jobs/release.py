"""Rebuilding all reporting tables and publishing them as one version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.jobs.catalog import migrate_stock_items
from orderloom.jobs.invoices import DELIVERY_SCHEMA, all_delivery_rows
from orderloom.plans import loads
from orderloom.plans.versions import Versions
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.extracts import read_table

#: The tables of a release and the amount that its manifest sums up.
CONTROL_AMOUNTS = {"ods_orders": "order_total", "ods_stock_item": "unit_price", "ods_confirmed_delivery_json": "value"}


def reporting_release(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Order totals, stock items and delivered lines of the whole history as one release; returns its manifest.

    Readers see the three tables of one release, and keep the earlier one until
    all are written.  The manifest holds each published table's rows and the exact
    sum of its amounts.
    """
    versions = Versions(warehouse or Warehouse.for_run(spark, "reporting-release"))
    items = migrate_stock_items(read_table(spark, source_dir, "stock_items"))
    tables = {"ods_orders": versions.table("ods_orders", loads.DAILY_SCHEMA, day="order_day"),
              "ods_stock_item": versions.table("ods_stock_item", items.schema),
              "ods_confirmed_delivery_json": versions.table("ods_confirmed_delivery_json", DELIVERY_SCHEMA)}
    change = versions.change()
    totals, days = loads.storable_days(spark, source_dir)
    change.drop_days(tables["ods_orders"], lambda day: True)
    change.put_days(tables["ods_orders"], totals, days)
    change.replace(tables["ods_stock_item"], items)
    change.replace(tables["ods_confirmed_delivery_json"], all_delivery_rows(spark, source_dir, versions.warehouse))
    change.publish()
    return reduce(DataFrame.unionByName, (
        table.read().agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                         F.coalesce(F.sum(F.col(CONTROL_AMOUNTS[name]).cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)").alias("amount_total"))
        for name, table in tables.items()))
