"""Invoice and order documents, the delivery load, and the document round trip."""

import datetime as dt
import decimal

import pytest

from orderloom.jobs import invoices
from orderloom.plans.warehouse import Warehouse
from orderloom.sql import reference_sql
from tests.oracle import assert_same_rows, duckdb_rows, parse_json


@pytest.mark.parametrize("job", ["invoice_json_load", "customer_delivery_invoice_load"])
@pytest.mark.parametrize("where", ["small", "medium", "odd"])
def test_delivery_load_matches_sql(spark, request, job, where):
    src = request.getfixturevalue(where)
    assert_same_rows(getattr(invoices, job)(spark, src), src, reference_sql(job))


def _json_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (int, decimal.Decimal)):
        return decimal.Decimal(v)
    return v


def _expected_documents(source_dir, parent, child, key, child_key, where="TRUE"):
    pcols, prows = duckdb_rows(source_dir, f"SELECT DISTINCT * FROM {parent} WHERE {where}")
    ccols, crows = duckdb_rows(source_dir, f"SELECT DISTINCT * FROM {child}")
    kids = {}
    for r in crows:
        d = {c: _json_value(v) for c, v in zip(ccols, r) if v is not None and c != key}
        kids.setdefault(r[ccols.index(key)], []).append(d)
    out = {}
    for r in prows:
        d = {c: _json_value(v) for c, v in zip(pcols, r) if v is not None}
        d["lines"] = sorted(kids.get(r[pcols.index(key)], []), key=lambda x: x[child_key])
        out[r[pcols.index(key)]] = d
    return out


def _normalise(doc):
    return {k: ([{kk: _json_value(vv) for kk, vv in x.items()} for x in v] if k == "lines" else _json_value(v))
            for k, v in doc.items()}


@pytest.mark.parametrize("where", ["small", "odd"])
def test_invoice_documents_hold_every_column(spark, request, where):
    src = request.getfixturevalue(where)
    got = {r.id: (r.date, parse_json(r.value)) for r in invoices.invoice_documents(spark, src).collect()}
    expected = _expected_documents(src, "invoices", "invoice_lines", "invoice_id", "invoice_line_id")
    assert set(got) == set(expected)
    for k, (date, doc) in got.items():
        assert _normalise(doc) == expected[k]
        assert date == dt.datetime.combine(dt.date.fromisoformat(doc["invoice_date"]), dt.time())


@pytest.mark.parametrize("where", ["small", "odd"])
def test_order_documents_hold_distinct_lines(spark, request, where):
    src = request.getfixturevalue(where)
    got = {r.id: parse_json(r.value) for r in invoices.order_documents(spark, src).collect()}
    expected = _expected_documents(src, "order_headers", "order_lines", "order_id", "order_line_id")
    assert set(got) == set(expected)
    for k, doc in got.items():
        assert _normalise(doc) == expected[k]


def test_invoice_without_lines_has_empty_array(spark, small):
    docs = [parse_json(r.value) for r in invoices.invoice_documents(spark, small).collect()]
    assert any(d["lines"] == [] for d in docs)


@pytest.mark.parametrize("where", ["small", "medium", "odd"])
def test_shred_gives_back_the_lines(spark, request, where):
    src = request.getfixturevalue(where)
    sql = """SELECT i.invoice_id, i.invoice_date, i.customer_id, l.invoice_line_id, l.stock_item_id, l.description,
                    l.quantity, l.unit_price, l.extended_price
             FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id"""
    assert_same_rows(invoices.invoice_document_shred(spark, src), src, sql)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_backfill_picks_invoices_delivered_on_customer_days(spark, request, where):
    src = request.getfixturevalue(where)
    _, rows = duckdb_rows(src, """
        SELECT invoice_id FROM invoices WHERE CAST(confirmed_delivery_time AS DATE) IN (
          SELECT CAST(confirmed_delivery_time AS DATE) FROM invoices WHERE customer_id = 1)""")
    got = [r.id for r in invoices.delivery_date_backfill(spark, src).collect()]
    assert sorted(got) == sorted(r[0] for r in rows)


def test_amount_text_round_trip(spark, scratch):
    from decimal import Decimal
    lines = spark.createDataFrame(
        [(1, 1, Decimal("230.50"), dt.date(2013, 1, 1)), (1, 1, Decimal("12345678.90"), dt.date(2013, 1, 1)),
         (2, -3, Decimal("0.10"), dt.date(2013, 1, 1)), (2, 2, None, dt.date(2013, 1, 1))],
        "invoice_id bigint, quantity int, unit_price decimal(18,2), invoice_date date")
    got = sorted((r.id, r.value or "") for r in invoices.lines_through_json(lines, scratch + "/doc").collect())
    assert got == [(1, "12345678.90"), (1, "230.50"), (2, ""), (2, "-0.30")]


def test_two_days_load_into_one_warehouse(spark, small, scratch):
    warehouse = Warehouse(spark, scratch + "/wh", "two_days")
    first = invoices.invoice_json_load(spark, small, "2013-01-01", warehouse=warehouse).count()
    both = invoices.invoice_json_load(spark, small, "2016-01-01", warehouse=warehouse)
    assert first > 0 and both.count() > first and both.select("date").distinct().count() == 2
