"""Property tests: round trips, idempotence and independence from partitioning."""

import datetime as dt
import re
from decimal import Decimal
from xml.etree import ElementTree

from hypothesis import HealthCheck, given, settings, strategies as st

from orderloom.functions.xml import xml_name

SPARK_SETTINGS = settings(max_examples=12, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

prices = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                     allow_nan=False, allow_infinity=False)
quantities = st.integers(min_value=-1000, max_value=1000)


@given(st.text(min_size=1, max_size=20))
def test_xml_names_are_legal_and_reversible(name):
    encoded = xml_name(name)
    assert re.fullmatch(r"[^\W\d][\w.\-]*", encoded, flags=re.UNICODE) or encoded.startswith("_x")
    decoded = re.sub(r"_x([0-9A-F]{8}|[0-9A-F]{4})_", lambda m: chr(int(m.group(1), 16)), encoded)
    if "_x" not in name:
        assert decoded == name


def test_xml_names_can_be_parsed():
    for name in ("m²", "5 €", "½ litre", "Größe-2", "a.b_c"):
        ElementTree.fromstring(f"<{xml_name(name)}/>")


@SPARK_SETTINGS
@given(st.lists(st.tuples(st.integers(1, 5), quantities, st.one_of(st.none(), prices)), min_size=1, max_size=30))
def test_amount_text_survives_the_json_round_trip(spark, tmp_path_factory, rows):
    from orderloom.jobs.invoices import lines_through_json
    data = [(inv, q, p, dt.date(2013, 1, 1)) for inv, q, p in rows]
    df = spark.createDataFrame(data, "invoice_id bigint, quantity int, unit_price decimal(18,2), invoice_date date")
    folder = str(tmp_path_factory.mktemp("doc")) + "/d"
    got = sorted((r.id, r.value or "") for r in lines_through_json(df, folder).collect())
    expected = sorted((inv, "" if p is None else f"{Decimal(q) * p:.2f}") for inv, q, p in rows)
    assert got == expected


@SPARK_SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 40), quantities, st.one_of(st.none(), prices)),
                min_size=0, max_size=40),
       st.integers(1, 7))
def test_order_totals_ignore_partitioning_and_copies(spark, lines, parts):
    from orderloom.operators.totals import order_totals
    headers = spark.createDataFrame([(o, dt.date(2016, 1, 1), 1) for o in range(1, 7)],
                                    "order_id bigint, order_date date, customer_id bigint")
    unique = {}
    for order, line_id, q, p in lines:
        unique.setdefault(line_id, (line_id, order, q, p))
    rows = list(unique.values())
    df = spark.createDataFrame(rows + rows[: len(rows) // 2],
                               "order_line_id bigint, order_id bigint, quantity int, unit_price decimal(18,2)")
    distinct = df.dropDuplicates(["order_line_id"]).repartition(parts)
    got = {r.order_id: r.amount for r in order_totals(headers.repartition(parts), distinct).collect()}
    expected = {}
    for line_id, order, q, p in rows:
        if p is not None:
            expected[order] = expected.get(order, Decimal(0)) + q * p
    assert got == {o: expected.get(o) for o in range(1, 7)}


@SPARK_SETTINGS
@given(st.lists(st.sampled_from(["2016-01-05", "2016-01-10", "2016-01-12", "2016-01-17", "2016-01-18", "2016-02-01"]),
                min_size=1, max_size=8))
def test_idempotent_refresh_twice_equals_once(spark, tmp_path_factory, days):
    from orderloom.plans import loads
    from orderloom.plans.warehouse import Warehouse
    from tests.builders import header, line, write_orders
    folder = str(tmp_path_factory.mktemp("src"))
    src = write_orders(spark, folder, [header(i + 1, d) for i, d in enumerate(days)],
                       [line(i + 1, i + 1, 2, "3.25") for i in range(len(days))])
    wh = Warehouse(spark, folder + "/wh", "prop_" + folder.rsplit("/", 1)[-1].replace("-", "_"))
    target = loads.daily_target(wh)
    loads.refresh_window(spark, src, target, "2016-01-10", overlap="replace")
    once = sorted(tuple(r) for r in target.read().collect())
    loads.refresh_window(spark, src, target, "2016-01-10", overlap="replace")
    assert sorted(tuple(r) for r in target.read().collect()) == once
    assert sorted(r[0] for r in once) == sorted(
        i + 1 for i, d in enumerate(days) if "2016-01-10" <= d <= "2016-01-17")
