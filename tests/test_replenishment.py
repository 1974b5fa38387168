import datetime as dt
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderloom.jobs import deliveries, invoices, release, replenishment
from orderloom.plans.versions import Versions
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.extracts import headered_lines, read_table
from orderloom.sql import reference_sql
from tests.builders import header, line, write_orders
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("where", ["small", "odd"])
@pytest.mark.parametrize("job", [replenishment.lead_time_peak_demand, replenishment.items_ordered_together, invoices.delivery_punctuality,
                                 deliveries.undelivered_order_backlog, release.reporting_release])
def test_job_matches_sql(spark, request, job, where):
    src = request.getfixturevalue(where)
    assert_same_rows(job(spark, src), src, reference_sql(job.__name__))


def test_demand_equals_a_sum_over_each_window(spark):
    rng, start = random.Random(3), dt.date(2020, 1, 1)
    daily = {(item, start + dt.timedelta(days=rng.randrange(60))): rng.randrange(9) for item in range(4) for _ in range(40)}
    lead = {0: 1, 1: 3, 2: 30, 3: 400}
    out = replenishment.demand_within(spark.createDataFrame([(i, d, q) for (i, d), q in daily.items()], "stock_item_id int, order_date date, quantity bigint"),
                                      spark.createDataFrame(list(lead.items()), "stock_item_id int, lead_days int")).collect()
    expected = {(i, d): sum(q for (j, e), q in daily.items() if j == i and 0 <= (d - e).days < lead[i]) for i, d in daily}
    assert {(r.stock_item_id, r.day): r.demand for r in out} == expected


def test_pairs_of_items_are_counted_by_as_many_tasks_as_they_need(spark, scratch, monkeypatch, capsys):
    monkeypatch.setattr(replenishment, "PAIRS_PER_TASK", 50)
    orders = {order: random.Random(order).sample(range(30), order % 12) for order in range(60)}
    write_orders(spark, scratch, [header(order, "2016-01-01") for order in orders],
                 [line(100 * order + k, order, 1, "1.00", item=item) for order, items in orders.items() for k, item in enumerate(items + items[:1])])
    found = replenishment.items_ordered_together(spark, scratch)
    expected = Counter(pair for items in orders.values() for pair in combinations(sorted(items), 2))
    assert {(r.item_a, r.item_b): r.orders_both for r in found.collect()} == expected
    found.explain()
    assert f"hashpartitioning(order_id, {1 + expected.total() // 50}), REPARTITION_BY_NUM" in re.sub(r"#\d+L?", "", capsys.readouterr().out)


def test_forecast_beats_last_year_and_ignores_later_orders(spark, medium, scratch):
    forecast = {(r.stock_item_id, r.forecast_month): r.forecast_quantity for r in replenishment.item_demand_forecast(spark, medium).collect()}
    lines = headered_lines(spark, medium, ["stock_item_id", "quantity"], ["order_date"])
    demand = {(r.stock_item_id, r.month): r.q for r in lines.groupBy("stock_item_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("q")).collect()}
    error = lambda guess: sum(abs(guess(item, month) - demand.get((item, month), 0)) for item, month in forecast)
    assert error(lambda i, m: forecast[i, m]) <= error(lambda i, m: demand.get((i, m.replace(year=2017)), 0))
    for name, where in (("order_headers", "order_date < '2018-01-01'"), ("order_lines", "true"), ("stock_items", "true")):
        read_table(spark, medium, name).where(where).write.parquet(f"{scratch}/{name}.parquet")
    assert forecast == {(r.stock_item_id, r.forecast_month): r.forecast_quantity for r in replenishment.item_demand_forecast(spark, scratch).collect()}


def test_a_release_that_fails_keeps_the_earlier_one(spark, small, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch + "/wh", "release_" + scratch.rsplit("-", 1)[-1])
    first = sorted(map(str, release.reporting_release(spark, small, warehouse=warehouse).collect()))
    version = Versions(warehouse).current.read().collect()
    with monkeypatch.context() as m:
        m.setattr(release, "all_delivery_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            release.reporting_release(spark, small, warehouse=warehouse)
    assert sorted(Versions(warehouse).current.read().collect(), key=str) == sorted(version, key=str)
    assert sorted(map(str, release.reporting_release(spark, small, warehouse=warehouse).collect())) == first
