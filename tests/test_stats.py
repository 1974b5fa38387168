"""Approximate and statistical reports, checked against exact answers."""

import math

import pytest

from orderloom.jobs import stats
from orderloom.sql import reference_sql
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("where", ["small", "medium", "odd"])
def test_distinct_customers_within_five_percent(spark, request, where):
    src = request.getfixturevalue(where)
    _, exact = duckdb_rows(src, """
        WITH h AS (SELECT DISTINCT order_id, order_date, customer_id FROM order_headers),
        l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id FROM order_lines)
        SELECT year(h.order_date), g.stock_group_name, count(DISTINCT h.customer_id)
        FROM l JOIN h ON l.order_id = h.order_id JOIN stock_item_groups b ON b.stock_item_id = l.stock_item_id
        JOIN stock_groups g ON g.stock_group_id = b.stock_group_id GROUP BY 1, 2""")
    got = {(r.order_year, r.stock_group_name): r.approx_customers
           for r in stats.approx_distinct_customers_by_group_year(spark, src).collect()}
    assert set(got) == {(r[0], r[1]) for r in exact}
    for y, g, n in exact:
        assert abs(got[(y, g)] - n) <= 0.05 * n, (y, g, got[(y, g)], n)


@pytest.mark.parametrize("where", ["small", "medium", "odd"])
def test_percentiles_within_rank_error(spark, request, where):
    src = request.getfixturevalue(where)
    _, rows = duckdb_rows(src, """
        WITH h AS (SELECT DISTINCT order_id, order_date FROM order_headers),
        l AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines WHERE unit_price IS NOT NULL)
        SELECT year(h.order_date), sum(l.quantity * l.unit_price) FROM l JOIN h ON l.order_id = h.order_id
        GROUP BY h.order_id, h.order_date""")
    by_year = {}
    for y, t in rows:
        by_year.setdefault(y, []).append(t)
    got = {r.order_year: r for r in stats.order_total_percentiles(spark, src).collect()}
    assert set(got) == set(by_year)
    for y, totals in by_year.items():
        totals.sort()
        n = len(totals)
        assert got[y].orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(totals) if t == getattr(got[y], name)]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (y, name)


@pytest.mark.parametrize("where", ["small", "medium", "odd"])
def test_trend_matches_sql(spark, request, where):
    src = request.getfixturevalue(where)
    cols, rows = duckdb_rows(src, reference_sql("group_quantity_trend"))
    expected = {r[0]: r for r in rows}
    got = stats.group_quantity_trend(spark, src).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[r.stock_group_id]
        assert r.stock_group_name == e[1]
        for a, b in zip(r[2:], e[2:]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (r, e)
