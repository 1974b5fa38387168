"""Moving the purchase order feed into the real catalogue and purchase order tables.

Catalogue, orders, lines and quarantine change together as one version.  Each
document is migrated once: a later run takes only documents that came since, adds
their rows in files of their own, and leaves all rows and ids that exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.functions import convert as C
from orderloom.jobs.catalog import STOCK_ITEM_COLUMNS
from orderloom.jobs.feed import accepted_records, check_documents
from orderloom.operators import catalogue as K, purchasing as P
from orderloom.plans.versions import VersionedTable, Versions
from orderloom.plans.warehouse import Warehouse
from orderloom.session import cut_lineage
from orderloom.sources import feed as S
from orderloom.sources.extracts import read_table

CATALOGUE_COLUMNS = (*STOCK_ITEM_COLUMNS, "custom_fields")
ORDER_SCHEMA = ("purchase_order_id bigint NOT NULL, doc_id bigint, record_index int, supplier_id int, order_date date, "
                "expected_delivery_date date, delivery_method_id int, supplier_reference string")
LINE_SCHEMA = ("doc_id bigint, record_index int, package_index int, purchase_order_id bigint NOT NULL, order_date date, "
               "delivery_method_id int, stock_item_id bigint, catalogue_item_name string, outer_package_id int, unit_price decimal(18,2)")
QUARANTINE_SCHEMA = "doc_id bigint, record_index int, field_name string, raw_value string, reason string"


def _catalogue(spark: SparkSession, source_dir: str, versions: Versions) -> tuple[VersionedTable, DataFrame]:
    """The catalogue table and its rows: the published ones, or those of the extract before the first merge."""
    extract = read_table(spark, source_dir, "stock_items").select(*CATALOGUE_COLUMNS)
    table = versions.table("stock_items", extract.schema)
    return table, table.read() if table.days() else extract


def feed_stock_item_catalogue_merge(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the feed's stock items into the catalogue, as one unit.

    Items are found by supplier and name; the last record of an item decides.  New
    items get ids, known ones the offered price.  Merging the same feed again
    changes nothing.
    """
    versions = Versions(warehouse or Warehouse.for_run(spark, "catalogue-merge"))
    table, catalogue = _catalogue(spark, source_dir, versions)
    _, checked = check_documents(S.read_documents(spark, source_dir))
    change = versions.change()
    change.replace(table, K.merge_offers(catalogue, K.offered_items(accepted_records(checked))))
    change.publish()
    return table.read()


def _linked_lines(accepted: DataFrame, orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Order lines with the id of their order and of the one catalogue item that they name, if it is only one."""
    rows = P.split_packages(accepted).select(
        "doc_id", "record_index", "package_index", C.to_int(F.col("package"))[0].alias("outer_package_id"),
        C.to_decimal(F.col("UnitPrice"), 18, 2)[0].alias("unit_price"),
        C.to_text(F.col("StockItemName"), strings_only=True)[0].alias("item_name"), C.to_int(F.col("Supplier"))[0].alias("supplier_id"))
    keyed = K.with_item_key(rows, F.col("item_name"), F.col("supplier_id")).drop("item_name", "supplier_id")
    of_order = orders.select("doc_id", "record_index", "purchase_order_id", "order_date", "delivery_method_id")
    return (keyed.join(of_order, ["doc_id", "record_index"]).join(K.single_items(catalogue), K.ITEM_KEY, "left").drop(*K.ITEM_KEY))


def purchase_order_migration(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Migrate feed documents into linked item, order and line tables; returns the lines.

    Rejected documents and records go to the quarantine table.  All tables are
    published as one version.  Existing items and orders keep their ids, and
    migrating the same documents again adds and changes nothing.
    """
    versions = Versions(warehouse or Warehouse.for_run(spark, "purchase-order-migration"))
    items, catalogue = _catalogue(spark, source_dir, versions)
    orders = versions.table("purchase_orders", ORDER_SCHEMA)
    lines = versions.table("purchase_order_lines", LINE_SCHEMA)
    quarantine = versions.table("purchase_order_quarantine", QUARANTINE_SCHEMA)
    migrated = versions.table("migrated_documents", "doc_id bigint")

    documents = cut_lineage(S.read_documents(spark, source_dir).join(migrated.read(), "doc_id", "left_anti"))
    if documents.isEmpty():
        return lines.read()
    classified, checked = check_documents(documents)
    accepted = accepted_records(checked)
    change = versions.change()
    merged = change.replace(items, K.merge_offers(catalogue, K.offered_items(accepted)))
    largest = orders.read().agg(F.max("purchase_order_id")).first()[0] or 0
    new_orders = P.purchase_orders(accepted, read_table(spark, source_dir, "delivery_methods"))
    written = change.add(orders, K.with_new_ids(new_orders, "purchase_order_id", ["doc_id", "record_index"], largest))
    change.add(lines, _linked_lines(accepted, written, merged))
    change.add(quarantine, P.quarantine(classified, checked))
    change.add(migrated, documents.select("doc_id"))
    change.publish()
    return lines.read()
