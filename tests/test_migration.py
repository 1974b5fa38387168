"""Merging the feed into the catalogue and migrating its purchase orders."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from orderloom.jobs import migration, suppliers
from orderloom.plans.versions import Versions
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.extracts import read_table


def rows(df):
    return sorted(map(str, df.collect()))


def record(name, supplier, price, **more):
    # a made-up purchase order record
    return {"StockItemName": name, "Supplier": supplier, "UnitPrice": price, "OrderDate": "2016-05-04", **more}


@pytest.fixture()
def source(spark, small, scratch):
    """Four catalogue items and some documents that name them; all made up for the test."""
    items = [(1, "Kettle", 5, "10.00"), (2, " KETTLE ", 6, "11.00"), (3, "Spoon", 5, "1.00"), (9, "spoon", 5, "2.00")]
    catalogue = read_table(spark, small, "stock_items").schema
    spark.createDataFrame([tuple({"stock_item_id": i, "stock_item_name": n, "supplier_id": s, "unit_price": Decimal(p)}.get(f.name) for f in catalogue)
                           for i, n, s, p in items], catalogue).write.parquet(scratch + "/stock_items.parquet")
    read_table(spark, small, "delivery_methods").write.parquet(scratch + "/delivery_methods.parquet")
    return scratch


def receive(spark, folder, documents, mode="append"):
    out = [(key, dt.datetime(2016, 6, 1) + dt.timedelta(hours=hour), "test", body if isinstance(body, str) else json.dumps({"PurchaseOrders": body}))
           for key, hour, body in documents]
    spark.createDataFrame(out, "doc_id bigint, received_at timestamp_ntz, source string, body string").write.mode(mode).parquet(folder + "/purchase_order_feed.parquet")


FIRST = [
    (1, 0, [record("kettle\t", "5", "12.50"), record("Spoon", 5, "3.00"), record("Kettle", "6", None), record("  ", 5, "1.00"), record("Fork", None, "1.00")]),
    (2, 5, [record("New item" + "x" * 120, 7, "4.00", OuterPackageId=[3, 4], Range="Kitchen"), record("Kettle", 5, "bad")]),
    (3, 1, [record("new ITEM" + "x" * 120, 7, "5.00", OuterPackageId=8), record("Kettle", 5, "13.00")]),
    (1, 9, [record("Kettle", 5, "99.00")]),  # received again: only the first receipt counts
    (4, 2, "{not json"),
]


def test_merge_follows_the_last_record_of_an_item(spark, source):
    receive(spark, source, FIRST)
    warehouse = Warehouse(spark, source + "/wh", "merge_" + source.rsplit("-", 1)[-1])
    merged = migration.feed_stock_item_catalogue_merge(spark, source, warehouse=warehouse)
    out = {r.stock_item_id: r for r in merged.collect()}
    assert {i: str(out[i].unit_price) for i in (1, 2, 3, 9)} == {1: "13.00", 2: "11.00", 3: "1.00", 9: "2.00"}
    (new,) = [r for i, r in out.items() if i > 9]
    assert (new.stock_item_name, new.supplier_id, str(new.unit_price), new.outer_package_id, new.size) == ("New item" + "x" * 120, 7, "4.00", None, None)
    assert json.loads(new.custom_fields) == {"Range": "Kitchen"}
    assert rows(migration.feed_stock_item_catalogue_merge(spark, source, warehouse=warehouse)) == rows(merged)


def test_lines_point_to_their_order_and_item_and_later_documents_add_rows(spark, source):
    receive(spark, source, FIRST)
    warehouse = Warehouse(spark, source + "/wh", "migrate_" + source.rsplit("-", 1)[-1])
    first = migration.purchase_order_migration(spark, source, warehouse=warehouse).collect()
    at = {(r.doc_id, r.record_index, r.package_index): r for r in first}
    assert sorted(at) == [(1, 0, 0), (1, 1, 0), (1, 2, 0), (1, 3, 0), (1, 4, 0), (2, 0, 0), (2, 0, 1), (3, 0, 0), (3, 1, 0)]
    assert [at[1, i, 0].stock_item_id for i in range(5)] == [1, None, 2, None, None]
    assert at[2, 0, 0].stock_item_id == at[2, 0, 1].stock_item_id == at[3, 0, 0].stock_item_id > 9
    assert at[2, 0, 0].purchase_order_id == at[2, 0, 1].purchase_order_id and len({r.purchase_order_id for r in first}) == 8
    assert rows(migration.purchase_order_migration(spark, source, warehouse=warehouse)) == sorted(map(str, first))
    receive(spark, source, [(5, 20, [record("Kettle", 5, "20.00"), record("Newest", 1, "1.00")])])
    second = migration.purchase_order_migration(spark, source, warehouse=warehouse).collect()
    assert set(first) < set(second) and len({r.purchase_order_id for r in second}) == 10
    quarantine = Versions(warehouse).table("purchase_order_quarantine", migration.QUARANTINE_SCHEMA).read()
    assert {(r.doc_id, r.record_index, r.reason) for r in quarantine.collect()} == {(4, None, "bad_document"), (2, 1, "bad_value")}


def test_terms_last_until_they_change(spark, source):
    def offer(day, price, name="Kettle", lead=3):
        return record(name, 5, price, OrderDate=day, LeadTimeDays=lead)

    receive(spark, source, [
        (1, 0, [offer("2016-01-05", "2.00"), offer("2016-01-01", "1.00", " KETTLE"), offer("2016-01-03", "1.0"), offer("2016-01-04", "9.00")]),
        (2, 3, [offer("2016-01-04", "1.00"), offer("2016-01-09", None), offer("2016-01-10", None, lead=None), offer("2016-02-01", "2.00"), offer(None, "5.00")]),
    ])
    out = sorted((str(r.valid_from), str(r.valid_to), r.stock_item_name, str(r.unit_price), r.lead_time_days) for r in suppliers.supplier_terms_history(spark, source).collect())
    assert out == [("2016-01-01", "2016-01-04", "KETTLE", "1.00", 3), ("2016-01-05", "2016-01-08", "Kettle", "2.00", 3),
                   ("2016-01-09", "2016-01-09", "Kettle", "None", 3), ("2016-01-10", "2016-01-31", "Kettle", "None", None),
                   ("2016-02-01", "None", "Kettle", "2.00", 3)]
