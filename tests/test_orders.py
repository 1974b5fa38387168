"""Daily order totals loads, their checks, and order extract reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderloom.jobs import orders
from orderloom.plans import loads
from orderloom.plans.warehouse import Warehouse
from tests.builders import header, line, write_orders

SQL_JOBS = ["daily_order_load", "daily_order_load_lenient", "daily_order_load_append", "multi_date_order_load",
            "order_load_precheck", "daily_order_summary", "late_arrival_report", "order_line_orphans",
            "order_header_dedupe", "order_line_dedupe", "order_target_upkeep", "order_total_restatement"]


def _warehouse(spark, scratch):
    return Warehouse(spark, scratch + "/wh", "t_" + scratch.rsplit("-", 1)[-1].replace("-", "_"))


def test_total_truncated_after_summing(spark, scratch):
    src = write_orders(spark, scratch + "/src", [header(1, "2016-01-01")],
                       [line(1, 1, 1, "0.60"), line(2, 1, 1, "0.70")])
    out = orders.daily_order_load(spark, src, "2016-01-01", warehouse=_warehouse(spark, scratch)).collect()
    assert [(r.order_id, r.order_total) for r in out] == [(1, 1)]


def test_strict_load_fails_whole_day_and_lenient_stores_zero(spark, scratch):
    src = write_orders(spark, scratch + "/src",
                       [header(1, "2016-01-01"), header(2, "2016-01-01"), header(3, "2016-01-01")],
                       [line(1, 1, 2, "5.00"), line(2, 2, 1, None)])
    wh = _warehouse(spark, scratch)
    target = loads.daily_target(wh)
    with pytest.raises(loads.LoadError):
        loads.daily_load(spark, src, target, "2016-01-01")
    assert target.read().count() == 0
    loads.daily_load(spark, src, target, "2016-01-01", missing="zero")
    assert sorted((r.order_id, r.order_total) for r in target.read().collect()) == [(1, 10), (2, 0), (3, 0)]


def test_total_outside_int_fails_even_when_lenient(spark, scratch):
    src = write_orders(spark, scratch + "/src", [header(1, "2016-01-01"), header(2, "2016-01-01")],
                       [line(1, 1, 1000, "2147483.65"), line(2, 2, 1, "1.00")])
    target = loads.daily_target(_warehouse(spark, scratch))
    with pytest.raises(loads.LoadError, match="int range"):
        loads.daily_load(spark, src, target, "2016-01-01", missing="zero")
    assert target.read().count() == 0


def test_total_just_below_int_limit_loads(spark, scratch):
    src = write_orders(spark, scratch + "/src", [header(1, "2016-01-01")], [line(1, 1, 1, "2147483647.50")])
    target = loads.daily_target(_warehouse(spark, scratch))
    loads.daily_load(spark, src, target, "2016-01-01")
    assert [r.order_total for r in target.read().collect()] == [2147483647]


def test_repeated_day_is_refused_and_append_doubles(spark, scratch):
    src = write_orders(spark, scratch + "/src", [header(1, "2016-01-01")], [line(1, 1, 2, "1.50")])
    target = loads.daily_target(_warehouse(spark, scratch))
    loads.daily_load(spark, src, target, "2016-01-01")
    with pytest.raises(loads.LoadError, match="refused"):
        loads.daily_load(spark, src, target, "2016-01-01")
    assert target.read().count() == 1
    loads.daily_load(spark, src, target, "2016-01-01", on_existing="append")
    assert target.read().count() == 2


def test_day_without_orders_loads_nothing_twice(spark, scratch):
    src = write_orders(spark, scratch + "/src", [header(1, "2016-01-01")], [line(1, 1, 2, "1.50")])
    target = loads.daily_target(_warehouse(spark, scratch))
    for _ in range(2):
        status = loads.daily_load(spark, src, target, "2016-03-01")
        assert status.row_count == 0
    assert target.read().count() == 0


def test_copies_and_orphans_count_once(spark, scratch):
    src = write_orders(spark, scratch + "/src", [header(1, "2016-01-01"), header(1, "2016-01-01")],
                       [line(1, 1, 2, "1.50"), line(1, 1, 2, "1.50"), line(2, 99, 1, "4.00")])
    out = orders.daily_order_load(spark, src, "2016-01-01", warehouse=_warehouse(spark, scratch)).collect()
    assert [(r.order_id, r.order_total) for r in out] == [(1, 3)]


def test_multi_day_statuses(spark, scratch):
    src = write_orders(spark, scratch + "/src", [header(1, "2016-01-01"), header(2, "2016-01-02")],
                       [line(1, 1, 2, "1.50")])
    wh = _warehouse(spark, scratch)
    target = loads.daily_target(wh)
    statuses = loads.load_days(spark, src, target, ["2016-01-01", "2016-01-02"],
                               status_table=loads.status_target(wh), run_id="r1")
    by_day = {s.order_day: s for s in statuses}
    assert by_day[dt.date(2016, 1, 1)].status == "loaded" and by_day[dt.date(2016, 1, 1)].row_count == 1
    assert by_day[dt.date(2016, 1, 2)].status == "failed"
    again = loads.load_days(spark, src, target, ["2016-01-01"])
    assert again[0].status == "refused"
    assert loads.status_target(wh).read().count() == 2


WITHOUT_DATES = "order_id bigint, order_date timestamp_ntz, order_total int, customer_id bigint, order_day date"


def _seeded(spark, warehouse, name, rows):
    """A target that holds ``(order_id, day or None)`` rows, null dates included."""
    days = [None if d is None else dt.date.fromisoformat(d) for _, d in rows]
    target = loads.daily_target(warehouse, name, WITHOUT_DATES)
    change = target.versions.change()
    change.put_days(target, spark.createDataFrame(
        [(i, d and dt.datetime.combine(d, dt.time()), 1, 1, d) for (i, _), d in zip(rows, days, strict=True)], WITHOUT_DATES), days)
    change.publish()
    return target


def _ids(target):
    return sorted(r.order_id for r in target.read().collect())


def _files(target):
    return {r.f for r in target.read().select(F.col("order_day"), F.input_file_name().alias("f")).collect()}


def test_window_refresh_covers_eight_days(spark, scratch):
    days = ["2016-01-09", "2016-01-10", "2016-01-17", "2016-01-18"]
    src = write_orders(spark, scratch + "/src", [header(i + 1, d) for i, d in enumerate(days)],
                       [line(i + 1, i + 1, 1, "2.00") for i in range(4)])
    target = loads.daily_target(_warehouse(spark, scratch))
    loads.refresh_window(spark, src, target, "2016-01-10")
    assert _ids(target) == [2, 3]


def test_window_refresh_append_duplicates_and_replace_is_idempotent(spark, scratch):
    src = write_orders(spark, scratch + "/src",
                       [header(1, "2016-01-05"), header(2, "2016-01-10"), header(3, "2016-01-30")],
                       [line(1, 1, 1, "2.00"), line(2, 2, 1, "3.00"), line(3, 3, 1, "4.00")])
    wh = _warehouse(spark, scratch)
    seed = [(1, "2016-01-05"), (2, "2016-01-10"), (3, "2016-01-30"), (4, None)]
    appended = _seeded(spark, wh, "w_append", seed)
    loads.refresh_window(spark, src, appended, "2016-01-10", overlap="append")
    assert _ids(appended) == [2, 2, 3, 4]
    replaced = _seeded(spark, wh, "w_replace", seed)
    kept = _files(replaced)
    loads.refresh_window(spark, src, replaced, "2016-01-10", overlap="replace")
    once = sorted(map(str, replaced.read().collect()))
    assert kept & _files(replaced)
    loads.refresh_window(spark, src, replaced, "2016-01-10", overlap="replace")
    assert once == sorted(map(str, replaced.read().collect())) and _ids(replaced) == [2, 3, 4]
    assert _ids(appended) == [2, 2, 3, 4]


def test_purge_keeps_unknown_dates_and_writes_no_rows(spark, scratch):
    target = _seeded(spark, _warehouse(spark, scratch), "w", [(1, "2016-01-01"), (2, "2016-02-03"), (3, None)])
    before = _files(target)
    loads.purge_before(target, "2016-02-03")
    assert _ids(target) == [2, 3] and _files(target) <= before


def test_columns_left_out_of_an_insert_are_null_unless_required(spark, scratch):
    target = _warehouse(spark, scratch).table("t", "order_id bigint NOT NULL, order_total int, note string")
    target.append(spark.createDataFrame([(7, 1)], "order_total int, order_id int"))
    assert [tuple(r) for r in target.read().collect()] == [(1, 7, None)]
    for schema in ("order_total int", "order_id bigint, other int"):
        with pytest.raises(ValueError):
            target.append(spark.createDataFrame([], schema))


def test_published_days_without_a_status_get_one_on_restart(spark, scratch):
    src = write_orders(spark, scratch + "/src", [header(i, f"2016-01-0{i}") for i in (1, 2, 3)], [line(i, i, 1, "2.00") for i in (1, 2, 3)])
    wh = _warehouse(spark, scratch)
    target, status = loads.daily_target(wh), loads.status_target(wh)
    days = ["2016-01-01", "2016-01-02", "2016-01-03"]
    loads.load_days(spark, src, target, days[:2])  # published, then stopped before any status was recorded
    for run in ("restart", "again"):
        loads.resume_days(spark, src, target, days, status_table=status, run_id=run)
        assert sorted((str(r.order_day), r.status, r.row_count) for r in loads.final_statuses(status).collect()) == [(d, "loaded", 1) for d in days]


def test_upkeep_keeps_one_target_for_all_jobs(spark, scratch):
    days = ["2016-01-01", "2016-02-03", "2016-02-10", "2016-02-11", "2016-03-01"]
    src = write_orders(spark, scratch + "/src", [header(i, d) for i, d in enumerate(days)], [line(i, i, 1, "2.00") for i in range(4)])
    wh = _warehouse(spark, scratch)
    first = sorted(map(str, orders.order_target_upkeep(spark, src, warehouse=wh).collect()))
    assert [r.split(",")[0] for r in first] == [f"Row(order_id={i}" for i in (1, 2, 3)]
    with pytest.raises(loads.LoadError, match="refused"):
        loads.daily_load(spark, src, loads.daily_target(wh), "2016-02-10")
    loads.refresh_window(spark, src, loads.daily_target(wh), "2016-02-03", overlap="replace")
    assert sorted(map(str, loads.daily_target(wh).read().drop("order_day").collect())) == first


def test_restatement_reloads_only_changed_days(spark, scratch):
    late = dt.datetime(2016, 1, 9)
    headers = [header(1, "2016-01-01"), header(2, "2016-01-02"), header(3, "2016-01-03"), header(4, "2016-01-03")]
    early = [line(i, i, 1, "2.00", edited=dt.datetime(2016, 1, i, 23, 59, 59)) for i in (1, 2, 3)]
    wh = _warehouse(spark, scratch)
    target = loads.daily_target(wh)
    loads.load_days(spark, write_orders(spark, scratch + "/first", headers, early), target, missing="zero")
    untouched = {r.order_id: r.f for r in target.read().select("order_id", F.input_file_name().alias("f")).collect()}
    src = write_orders(spark, scratch + "/later", headers, [*early, line(5, 2, 3, None, edited=late), line(6, 4, 0, "1.00", edited=late),
                                                           line(7, 3, 1, "0.50", edited=dt.datetime(2016, 1, 4)), line(7, 3, 1, "0.50", edited=dt.datetime(2016, 1, 4))])
    out = {(r.order_id, str(r.loaded_total), str(r.current_total), r.late_lines) for r in orders.order_total_restatement(spark, src, warehouse=wh).collect()}
    assert out == {(3, "2.00", "2.50", 1), (4, "None", "0.00", 1)}
    now = {r.order_id: r.f for r in target.read().select("order_id", F.input_file_name().alias("f")).collect()}
    assert {i for i in now if now[i] == untouched[i]} == {1, 2} and len(now) == 4
