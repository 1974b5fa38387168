"""Order-to-invoice reconciliation against its reference SQL."""

import pytest

from orderloom.jobs.reconciliation import order_invoice_reconciliation
from orderloom.sql import reference_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("where", ["small", "medium", "odd"])
def test_reconciliation_matches_sql(spark, request, where):
    src = request.getfixturevalue(where)
    assert_same_rows(order_invoice_reconciliation(spark, src), src, reference_sql("order_invoice_reconciliation"))


def test_statuses_cover_the_data(spark, medium):
    statuses = {r.status for r in order_invoice_reconciliation(spark, medium).select("status").distinct().collect()}
    assert statuses <= {"not_invoiced", "short", "exact", "over"} and "exact" in statuses
