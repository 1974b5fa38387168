"""Generic table operators: typed targets, positional inserts, deletes, NOT NULL, document readers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderloom.operators.documents import rows_to_rooted_json
from orderloom.plans.warehouse import Warehouse


def _wh(spark, scratch):
    return Warehouse(spark, scratch + "/wh", "ops_" + scratch.rsplit("-", 1)[-1].replace("-", "_"))


def test_not_null_violation_writes_nothing(spark, scratch):
    target = _wh(spark, scratch).table("t", "k bigint NOT NULL, v string")
    target.append(spark.createDataFrame([(1, "a")], "k bigint, v string"))
    with pytest.raises(Exception, match="NOT NULL"):
        target.append(spark.createDataFrame([(2, "b"), (None, "c")], "k bigint, v string"))
    assert [tuple(r) for r in target.read().collect()] == [(1, "a")]


def test_insert_by_position_needs_every_column(spark, scratch):
    target = _wh(spark, scratch).table("t", "k bigint, v string")
    target.insert_by_position(spark.createDataFrame([(1, "a")], "x int, y string"))
    with pytest.raises(ValueError):
        target.insert_by_position(spark.createDataFrame([(1,)], "x int"))
    assert [tuple(r) for r in target.read().collect()] == [(1, "a")]


def test_delete_where_keeps_unknown(spark, scratch):
    target = _wh(spark, scratch).table("t", "k bigint, d date")
    target.replace(spark.createDataFrame([(1, dt.date(2016, 1, 1)), (2, None), (3, dt.date(2016, 3, 1))],
                                         "k bigint, d date"))
    target.delete_where(F.col("d") < F.lit(dt.date(2016, 2, 1)))
    assert sorted(r.k for r in target.read().collect()) == [2, 3]


def test_replace_is_atomic_on_failure(spark, scratch):
    target = _wh(spark, scratch).table("t", "k bigint NOT NULL")
    target.replace(spark.createDataFrame([(1,)], "k bigint"))
    with pytest.raises(Exception):
        target.replace(spark.createDataFrame([(2,), (None,)], "k bigint"))
    assert [r.k for r in target.read().collect()] == [1]


def test_rooted_json_keeps_row_order_and_drops_nulls(spark):
    df = spark.createDataFrame([(2, None), (1, 5)], "k int, `a b` bigint")
    doc = rows_to_rooted_json(df, "k", "root").collect()[0]["document"]
    assert doc == '{"root":[{"k":1,"a b":5},{"k":2}]}'
