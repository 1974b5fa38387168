"""Group quantity reports and the yearly pivot, checked against reference SQL."""

import json
import xml.etree.ElementTree as ET

import pytest

from orderloom.jobs import reports

SQL_JOBS = ["yearly_group_pivot", "group_quantity_by_year", "group_quantity_by_month",
            "top_items_by_year", "ungrouped_item_sales", "pivot_json_export", "pivot_xml_export"]


def test_pivot_is_ordered_by_year(spark, medium):
    years = [r["Years"] for r in reports.yearly_group_pivot(spark, medium).collect()]
    assert years == sorted(years) == [2013, 2014, 2015, 2016, 2017]


def test_pivot_json_parses_back_to_pivot(spark, medium, scratch):
    pivot = [r.asDict() for r in reports.yearly_group_pivot(spark, medium).collect()]
    doc = reports.pivot_json_export(spark, medium, output_dir=scratch + "/json").collect()[0]["document"]
    parsed = json.loads(doc)["Order Summary by year 2013-2017"]
    # compact: re-serialising without white space reproduces the text
    assert json.dumps(json.loads(doc), separators=(",", ":"), ensure_ascii=False) == doc
    expected = [{k: v for k, v in row.items() if v is not None} for row in pivot]
    assert parsed == expected
    assert list(parsed[0].keys())[0] == "Years"
    saved = spark.read.text(scratch + "/json", wholetext=True).collect()
    assert [r["value"].rstrip("\n") for r in saved] == [doc]


def test_pivot_xml_elements(spark, medium, scratch):
    pivot = [r.asDict() for r in reports.yearly_group_pivot(spark, medium).collect()]
    doc = reports.pivot_xml_export(spark, medium, output_dir=scratch + "/xml").collect()[0]["document"]
    root = ET.fromstring(f"<r>{doc}</r>")
    assert [e.tag for e in root] == ["Order_x0020_Summary"] * len(pivot)
    first = root[0]
    assert first[0].tag == "Years" and first[1].tag == "T-Shirts" and first[2].tag == "USB_x0020_Novelties"
    assert int(first.find("Years").text) == pivot[0]["Years"]


def test_empty_pivot_gives_null_document(spark):
    from orderloom.operators.documents import rows_to_rooted_json, rows_to_xml_fragment
    empty = spark.createDataFrame([], "Years int, `A B` bigint")
    assert rows_to_rooted_json(empty, "Years", "root").collect()[0]["document"] is None
    assert rows_to_xml_fragment(empty, "Years", "row").collect()[0]["document"] is None


def test_xml_escapes_names_and_text(spark):
    from orderloom.operators.documents import rows_to_xml_fragment
    df = spark.createDataFrame([(1, "x<&")], "k int, `A B` string")
    doc = rows_to_xml_fragment(df, "k", "row").collect()[0]["document"]
    assert doc == "<row><k>1</k><A_x0020_B>x&lt;&amp;</A_x0020_B></row>"


def test_top_items_ranks_ties_by_item(spark):
    from orderloom.operators.links import item_period_sums
    from pyspark.sql import functions as F, Window
    rows = [(2015, i, 5) for i in range(30)] + [(2015, 99, 7)]
    df = spark.createDataFrame(rows, "order_year int, stock_item_id bigint, quantity int")
    sums = item_period_sums(df, ["order_year"])
    top = sums.withColumn("r", F.row_number().over(
        Window.partitionBy("order_year").orderBy(F.desc("quantity"), "stock_item_id"))).where("r <= 3")
    assert [r["stock_item_id"] for r in top.orderBy("r").collect()] == [99, 0, 1]


def test_dynamic_pivot_agrees_with_long_form(spark, small):
    wide = reports.dynamic_group_pivot(spark, small)
    long = reports.group_quantity_by_year(spark, small).where("stock_group_name IS NOT NULL").collect()
    cells = {(r.order_year, r.stock_group_name): r.quantity for r in long}
    names = [c for c in wide.columns if c != "order_year"]
    assert set(n for _, n in cells) <= set(names)
    for row in wide.collect():
        for n in names:
            assert row[n] == cells.get((row.order_year, n))


def test_broadcast_only_below_the_bound(spark):
    from orderloom.functions.broadcast import bounded_broadcast
    small_df = spark.range(10)
    big_df = spark.range(1000)
    joined_small = spark.range(100000).join(bounded_broadcast(small_df, max_rows=100), "id")
    joined_big = spark.range(100000).join(bounded_broadcast(big_df, max_rows=100), "id")
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in joined_big._jdf.queryExecution().analyzed().toString().lower()
