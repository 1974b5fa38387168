"""Tables that change together."""

import datetime as dt

import pytest

from orderloom.plans.versions import StaleVersion, Versions
from orderloom.plans.warehouse import Warehouse


@pytest.fixture()
def versions(spark, scratch):
    return Versions(Warehouse(spark, scratch + "/wh", "v_" + scratch.rsplit("-", 1)[-1]))


def ids(table):
    return sorted(r[0] for r in table.read().collect())


def test_a_job_stopped_between_two_writes_changes_no_table(spark, versions):
    a, b = versions.table("a", "id int"), versions.table("b", "id int NOT NULL")
    first = versions.change()
    first.replace(a, spark.createDataFrame([(1,)], "id int"))
    first.replace(b, spark.createDataFrame([(2,)], "id int"))
    assert ids(a) == ids(b) == []
    first.publish()
    second = versions.change()
    second.replace(a, spark.createDataFrame([(10,)], "id int"))
    with pytest.raises(Exception, match="NOT NULL"):
        second.replace(b, spark.createDataFrame([(None,)], "id int"))
    assert (ids(a), ids(b)) == ([1], [2])


def test_a_change_from_an_older_version_is_refused(spark, versions):
    a = versions.table("a", "id int")
    slow, quick = versions.change(), versions.change()
    for change, value in ((slow, 1), (quick, 2)):
        change.add(a, spark.createDataFrame([(value,)], "id int"))
    quick.publish()
    with pytest.raises(StaleVersion):
        slow.publish()
    assert ids(a) == [2]


def test_days_are_replaced_added_to_and_dropped(spark, versions):
    days = [dt.date(2020, 1, i) for i in range(1, 6)]
    t = versions.table("t", "id int, day date", day="day")

    def put(start, chosen, **options):
        change = versions.change()
        change.put_days(t, spark.createDataFrame([(start + i, d) for i, d in enumerate(chosen)], "id int, day date"), chosen, **options)
        change.publish()

    put(0, [*days, None])
    reader = t.read()
    put(10, days[1:3])
    put(20, [days[0], None], keep=True)
    assert ids(t) == [0, 3, 4, 5, 10, 11, 20, 21] and t.days() == {*days, None}
    change = versions.change()
    change.drop_days(t, lambda d: d in days[:2])
    change.publish()
    assert ids(t) == [3, 4, 5, 11, 21]
    assert sorted(r.id for r in reader.collect()) == [0, 1, 2, 3, 4, 5]
