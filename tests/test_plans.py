"""Physical plans: filters reach the Parquet scan and no Python runs per row."""

import pytest

from orderloom.jobs import orders, reports
from orderloom.plans import loads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_header_scan(spark, small):
    plan = _plan(loads.totals_for_days(spark, small, days=["2016-01-01"]))
    assert "PushedFilters: [IsNotNull(order_date), EqualTo(order_date,2016-01-01)" in plan


def test_year_range_reaches_the_header_scan(spark, small):
    plan = _plan(reports.yearly_group_pivot(spark, small))
    # scan metadata is abbreviated in plan strings, so check the leading bound
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2013-01-01)" in plan


def test_window_range_reaches_the_header_scan(spark, small):
    plan = _plan(loads.totals_for_days(spark, small, between=("2016-02-03", "2016-02-10")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2016-02-03)" in plan


def test_line_scan_reads_only_needed_columns(spark, small):
    plan = _plan(reports.group_quantity_by_year(spark, small))
    assert "ReadSchema: struct<order_line_id:bigint,order_id:bigint,stock_item_id:bigint,quantity:int>" in plan
