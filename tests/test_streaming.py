"""Streaming jobs over hand-built landing folders, with a restart between batches."""

import datetime as dt
import json

from orderloom.plans.warehouse import Warehouse
from orderloom.streaming import group_quantity, invoice_documents, order_totals, timely_order_totals
from orderloom.streaming.sinks import CurrentRows
from tests.builders import HEADER_SCHEMA, LINE_SCHEMA, header, line


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _warehouse(spark, scratch, name):
    return Warehouse(spark, scratch + "/wh", name + "_" + scratch.rsplit("-", 1)[-1].replace("-", "_"))


def test_order_totals_wait_for_headers_and_survive_restart(spark, scratch):
    wh = _warehouse(spark, scratch, "live")
    h, l, ckpt = scratch + "/h", scratch + "/l", scratch + "/ckpt"
    t0 = dt.datetime(2016, 1, 1, 10)
    # first landing: a header, its line, a line copy, and a line whose header comes later
    _land(spark, [header(1, "2016-01-01", edited=t0)], HEADER_SCHEMA, h)
    _land(spark, [line(1, 1, 2, "1.50", edited=t0), line(1, 1, 2, "1.50", edited=t0),
                  line(2, 2, 3, "2.00", edited=t0)], LINE_SCHEMA, l)
    order_totals.start(spark, h, l, wh, ckpt).awaitTermination()
    first = {r.order_id: (r.line_count, r.order_total) for r in order_totals.result(wh).collect()}
    assert first == {1: (1, 3)}
    # second landing after a restart: order 2's header, another line of order 1, an unpriced line
    t1 = t0 + dt.timedelta(hours=5)
    _land(spark, [header(2, "2016-01-01", edited=t1), header(3, "2016-01-01", edited=t1)], HEADER_SCHEMA, h)
    _land(spark, [line(3, 1, 1, "0.25", edited=t1), line(4, 3, 5, None, edited=t1)], LINE_SCHEMA, l)
    order_totals.start(spark, h, l, wh, ckpt).awaitTermination()
    final = {r.order_id: (r.line_count, r.order_total) for r in order_totals.result(wh).collect()}
    assert final == {1: (2, 3.25), 2: (1, 6), 3: (1, None)}


def test_group_quantities_drop_late_rows(spark, scratch):
    wh = _warehouse(spark, scratch, "groups")
    h, l, ckpt = scratch + "/h", scratch + "/l", scratch + "/ckpt"
    bridge = spark.createDataFrame([(1, 7, 3), (2, 7, 3), (3, 8, 4)],
                                   "stock_item_stock_group_id bigint, stock_item_id bigint, stock_group_id int")
    groups = spark.createDataFrame([(3, "Mugs"), (4, "Toys")], "stock_group_id int, stock_group_name string")
    day = dt.datetime(2016, 1, 1, 10)
    _land(spark, [header(1, "2016-01-01", edited=day)], HEADER_SCHEMA, h)
    _land(spark, [line(1, 1, 2, "1.00", item=7, edited=day), line(2, 1, 5, "1.00", item=8, edited=day)], LINE_SCHEMA, l)
    group_quantity.start(spark, h, l, bridge, groups, wh, ckpt).awaitTermination()
    before = sorted(tuple(r) for r in group_quantity.result(wh).collect())
    assert group_quantity.compact(wh) >= 0
    assert sorted(tuple(r) for r in group_quantity.result(wh).collect()) == before
    late = dt.datetime(2016, 1, 9, 0, 0)          # on order day + 8 days: too late
    on_time = dt.datetime(2016, 1, 8, 23, 59)     # the last moment that still counts
    _land(spark, [line(3, 1, 100, "1.00", item=7, edited=on_time)], LINE_SCHEMA, l)
    _land(spark, [line(4, 1, 1000, "1.00", item=7, edited=late)], LINE_SCHEMA, l)
    group_quantity.start(spark, h, l, bridge, groups, wh, ckpt).awaitTermination()
    got = {(r.order_date, r.stock_group_id): r.quantity for r in group_quantity.result(wh).collect()}
    # item 7 sits twice in group 3, so its quantity links twice
    assert got == {(dt.date(2016, 1, 1), 3): 2 * (2 + 100), (dt.date(2016, 1, 1), 4): 5}
    group_quantity.compact(wh)
    group_quantity.compact(wh)      # nothing new: a second compaction changes nothing
    again = {(r.order_date, r.stock_group_id): r.quantity for r in group_quantity.result(wh).collect()}
    assert again == got


def test_invoice_documents_follow_late_lines(spark, scratch):
    wh = _warehouse(spark, scratch, "docs")
    inv, lines, ckpt = scratch + "/i", scratch + "/l", scratch + "/ckpt"
    t = dt.datetime(2016, 1, 2, 8)
    inv_row = (10, 1, None, 2, dt.date(2016, 1, 1), None, False, None, 3, 0, None, None, t)
    _land(spark, [inv_row], invoice_documents.INVOICE_SCHEMA, inv)
    _land(spark, [(100, 11, 7, "made-up mug", 7, 2, None, None, None, None, None, t)],
          invoice_documents.LINE_SCHEMA, lines)   # a line whose invoice comes later
    invoice_documents.start(spark, inv, lines, wh, ckpt).awaitTermination()
    assert [json.loads(r.value)["lines"] for r in invoice_documents.result(wh).collect()] == [[]]
    _land(spark, [(11, 2, 5, 1, dt.date(2016, 1, 1), "PO9", False, None, 1, 0, None, None, t)],
          invoice_documents.INVOICE_SCHEMA, inv)
    _land(spark, [(101, 10, 8, "made-up hat", 7, 1, None, None, None, None, None, t)],
          invoice_documents.LINE_SCHEMA, lines)
    invoice_documents.start(spark, inv, lines, wh, ckpt).awaitTermination()
    docs = {r.id: json.loads(r.value) for r in invoice_documents.result(wh).collect()}
    assert [x["invoice_line_id"] for x in docs[10]["lines"]] == [101]
    assert [x["invoice_line_id"] for x in docs[11]["lines"]] == [100]
    assert docs[11]["customer_purchase_order_number"] == "PO9" and "order_id" not in docs[10]


def test_a_stopped_and_replayed_batch_loses_no_row(spark, scratch):
    rows = CurrentRows(Warehouse(spark, scratch + "/wh", "live_rows"), "live", "id bigint, v string", "id")
    rows.write(spark.range(100).selectExpr("id", "'old' as v"), 0)
    rows.compact()
    batch = spark.range(90, 110).selectExpr("id", "'new' as v")
    rows.write(batch.where("id < 95"), 1)  # the write stopped halfway
    rows.write(batch, 1)
    expected = {i: "old" if i < 90 else "new" for i in range(110)}
    assert dict(rows.read().collect()) == expected
    rows.compact()
    assert dict(rows.read().collect()) == expected


def test_a_large_partition_is_written_by_several_tasks(spark, scratch):
    target = Warehouse(spark, scratch + "/wh", "large").table("t", "id bigint, v string, day int", partition_by="day")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        target.publish_partitions(spark.range(0, 400_000, 1, 8).selectExpr("id", "sha2(cast(id as string), 256) as v", "1 as day"), [1])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(target.read().inputFiles()) > 1


def test_timely_totals_drop_late_rows_whatever_the_batches_and_forget_old_orders(spark, scratch):
    def at(day, hour=0):
        return dt.datetime(2016, 1, 1) + dt.timedelta(days=day, hours=hour)

    days = [str((dt.date(2016, 1, 1) + dt.timedelta(days=7 * i))) for i in range(6)]
    headers = [header(i, d, edited=at(7 * i, 9)) for i, d in enumerate(days)]
    headers += [header(90, "2016-01-01", edited=at(8)), header(91, "2016-01-20", edited=at(18, 23)), header(92, "2016-01-01", edited=at(7, 23))]
    lines = [line(10 * i + k, i, k, "1.50", edited=at(7 * i + late, 10)) for i in range(6) for k, late in enumerate((0, 1, 7, 8, 20))]
    lines += [line(10, 1, 0, "1.50", edited=at(7, 10)), line(900, 90, 1, "1.00", edited=at(1)), line(920, 92, 1, None, edited=at(0)), line(930, 93, 1, "1.00", edited=at(2))]
    expected = {i: (3, 4.5) for i in range(6)} | {92: (1, None)}
    for files in (1, 7):
        wh, folder = _warehouse(spark, scratch, f"timely{files}"), f"{scratch}/{files}"
        for rows, schema, name in ((headers, HEADER_SCHEMA, "h"), (lines, LINE_SCHEMA, "l")):
            rows = sorted(rows, key=lambda r: r[-1])
            size = -(-len(rows) // files)
            for start in range(0, len(rows), size):
                _land(spark, rows[start:start + size], schema, f"{folder}/{name}")
        query = timely_order_totals.start(spark, f"{folder}/h", f"{folder}/l", wh, f"{folder}/ckpt", files_per_trigger=1)
        query.awaitTermination()
        assert {r.order_id: (r.line_count, r.order_total) for r in timely_order_totals.result(wh).collect()} == expected
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3


def test_timely_totals_of_many_orders_share_their_state(spark, scratch):
    wh, n, customer = _warehouse(spark, scratch, "many"), 2000, 2**53 + 1
    at = dt.datetime(2016, 1, 1, 10)
    _land(spark, [(i, customer, *header(i, "2016-01-01", edited=at)[2:]) for i in range(n)], HEADER_SCHEMA, scratch + "/h")
    _land(spark, [line(i, i, 2, "1.50", edited=at) for i in range(n)], LINE_SCHEMA, scratch + "/l")
    query = timely_order_totals.start(spark, scratch + "/h", scratch + "/l", wh, scratch + "/ckpt")
    query.awaitTermination()
    rows = timely_order_totals.result(wh).collect()
    assert len(rows) == n and {(r.customer_id, r.line_count, r.order_total) for r in rows} == {(customer, 1, 3)}
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] < n / 4
