"""Merging the stock items that suppliers offer into the catalogue.

An item is known by its supplier and its whole name, white space at the ends and
case ignored.  Every side is reduced to one row per item before it meets another,
so an item that very many records name costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderloom.functions import convert as C
from orderloom.operators.purchasing import feed_item_columns
from orderloom.session import cut_lineage

ITEM_KEY = ["item_name_key", "item_supplier_id"]
#: New ids are dealt out in this many interleaved sequences, each numbered by a task of its own.
ID_SEQUENCES = 4096


def trimmed(name: Column) -> Column:
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def with_item_key(rows: DataFrame, name: Column, supplier: Column) -> DataFrame:
    """``rows`` with the two columns of ``ITEM_KEY``; both are null unless there is a name and a supplier."""
    known = (trimmed(name) != "") & supplier.isNotNull()
    return rows.withColumn(ITEM_KEY[0], F.when(known, F.lower(trimmed(name)))).withColumn(ITEM_KEY[1], F.when(known, supplier))


def with_new_ids(rows: DataFrame, name: str, keys: list[str], above: int) -> DataFrame:
    """``rows`` with unique ids greater than ``above`` that depend only on the rows' ``keys`` (which must be unique).

    Ids have gaps: each of several sequences takes every n-th number, so no
    task has to see all rows and none has to wait for another's count.
    """
    share = F.pmod(F.xxhash64(*keys), F.lit(ID_SEQUENCES))
    place = F.row_number().over(Window.partitionBy("_share").orderBy(*keys))
    return (rows.withColumn("_share", share)
            .withColumn(name, F.lit(above) + 1 + F.col("_share") + ID_SEQUENCES * (place - 1).cast("bigint")).drop("_share"))


def offered_items(accepted: DataFrame) -> DataFrame:
    """One row per item in accepted feed records, as its last received record describes it."""
    name = C.to_text(F.col("StockItemName"), strings_only=True)[0]
    rows = accepted.select(
        F.struct("received_at", "doc_id", "record_index").alias("received"), trimmed(name).alias("stock_item_name"),
        C.to_int(F.col("OuterPackageId"))[0].alias("outer_package_id"), *feed_item_columns())
    keyed = with_item_key(rows, F.col("stock_item_name"), F.col("supplier_id")).where(F.col(ITEM_KEY[0]).isNotNull())
    columns = [c for c in rows.columns if c != "received"]
    last = keyed.groupBy(*ITEM_KEY).agg(F.max_by(F.struct(*columns), "received").alias("item"))
    return last.select(*ITEM_KEY, "item.*")


def merge_offers(catalogue: DataFrame, offers: DataFrame) -> DataFrame:
    """``catalogue`` with the prices of ``offers`` and with the items that it didn't have.

    An offer that one catalogue item matches sets its price, unless the offer has
    none.  One that several match changes nothing.  One without a match becomes a
    new item with an id above all others; columns that offers lack are null.
    """
    keyed = with_item_key(catalogue, F.col("stock_item_name"), F.col("supplier_id"))
    known = keyed.where(F.col(ITEM_KEY[0]).isNotNull()).groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("matches"))
    decided = cut_lineage(offers.join(known, ITEM_KEY, "left"))
    prices = decided.where((F.col("matches") == 1) & F.col("unit_price").isNotNull()).select(*ITEM_KEY, F.col("unit_price").alias("offered_price"))
    kept = keyed.join(prices, ITEM_KEY, "left").withColumn("unit_price", F.coalesce("offered_price", "unit_price")).select(catalogue.columns)
    largest = catalogue.agg(F.max("stock_item_id")).first()[0] or 0
    new = with_new_ids(decided.where("matches is null"), "stock_item_id", ITEM_KEY, largest).drop(*ITEM_KEY, "matches")
    return kept.unionByName(new, allowMissingColumns=True)


def single_items(catalogue: DataFrame) -> DataFrame:
    """Id and name of each item key that exactly one catalogue item has."""
    keyed = with_item_key(catalogue, F.col("stock_item_name"), F.col("supplier_id")).where(F.col(ITEM_KEY[0]).isNotNull())
    one = keyed.groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("matches"), F.first("stock_item_id").alias("stock_item_id"),
                                       F.first("stock_item_name").alias("catalogue_item_name"))
    return one.where("matches = 1").drop("matches")
