"""Per-order totals kept current from streams, over rows that arrive within a week of the order day.

A header or line counts if it was last edited from midnight of the order day until
seven days after that day.  What a line is worth depends on its order's day, which
may not be known yet, so the state of an order holds one sum per day of arrival,
however many lines it has.  Orders are kept in groups, as a call per order would
take far longer than its sums do.  Once the watermark has passed the last moment at
which a row could count, an order leaves its group, and an empty group leaves the
state, so the state stays as large as about a week of orders.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderloom.operators.totals import line_amount
from orderloom.plans.warehouse import Warehouse
from orderloom.streaming.order_totals import HEADER_SCHEMA, LINE_SCHEMA, TARGET_SCHEMA, event_time
from orderloom.streaming.sinks import CurrentRows

LATENESS_DAYS = 7
#: Rows come in the order of their arrival time, but for those of one batch; a day is ample.
WATERMARK_DELAY = "1 day"
#: Orders are dealt over so many groups by their id; a running stream keeps the number it began with.
ORDER_GROUPS = 256
#: The orders of a group, and for each order and day of arrival the lines and their amount.
STATE_SCHEMA = ("order_ids array<bigint>, order_dates array<date>, customer_ids array<bigint>, "
                "sum_ids array<bigint>, days array<date>, lines array<bigint>, amounts array<decimal(38,2)>")


def arrivals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers in time and lines as one stream of events; repeated rows, which share their arrival time, count once."""
    headers = headers.withColumn("event_time", event_time("last_edited_when")).withWatermark("event_time", WATERMARK_DELAY)
    lines = lines.withColumn("event_time", event_time("last_edited_when")).withWatermark("event_time", WATERMARK_DELAY)
    arrived = F.to_date("last_edited_when")
    in_time = arrived.between(F.col("order_date"), F.date_add("order_date", LATENESS_DAYS))
    none = F.lit(None)
    h = headers.where(in_time).select("order_id", "event_time", "order_date", "customer_id", none.cast("date").alias("arrived"),
                                      none.cast("decimal(38,2)").alias("amount"))
    # customers of lines aren't null, as pandas would turn all ids into floats
    l = lines.dropDuplicates(["order_line_id", "event_time"]).select(
        "order_id", "event_time", none.cast("date").alias("order_date"), F.lit(0).cast("bigint").alias("customer_id"),
        arrived.alias("arrived"), line_amount().cast("decimal(38,2)").alias("amount"))
    return h.unionByName(l)


def _add(a, b):
    return b if a is None else a if b is None else a + b


def _last_day(header: tuple | None, sums: dict[dt.date, tuple]) -> dt.date:
    """The last day on which a row of the order can arrive and count."""
    return (header[0] if header else max(sums)) + dt.timedelta(days=LATENESS_DAYS)


def _end_ms(last_day: dt.date) -> int:
    """Midnight after the day, and a day more for time zones."""
    end = dt.datetime.combine(last_day + dt.timedelta(days=2), dt.time(), dt.timezone.utc)
    return int(end.timestamp() * 1000)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new events into the state of a group of orders and give the current totals of those whose header is known."""
    headers, sums = {}, defaultdict(dict)
    if state.exists:
        ids, dates, customers, *daily = state.get
        headers = {order: (date, customer) for order, date, customer in zip(ids, dates, customers, strict=True)}
        for order, day, n, amount in zip(*daily, strict=True):
            sums[order][day] = n, amount
    changed = set()
    for events in () if state.hasTimedOut else batches:
        columns = (events[c].tolist() for c in ("order_id", "order_date", "customer_id", "arrived", "amount"))
        for order, date, customer, arrived, amount in zip(*columns, strict=True):
            changed.add(order)
            if arrived is None:
                headers[order] = date, customer
            else:
                n, total = sums[order].get(arrived, (0, None))
                sums[order][arrived] = n + 1, _add(total, amount)
    for order in changed & headers.keys():
        first, last = headers[order][0], _last_day(headers[order], {})
        sums[order] = {day: s for day, s in sums[order].items() if first <= day <= last}
    totals = [(order, *headers[order], sum(n for n, _ in sums[order].values()), reduce(_add, (a for _, a in sums[order].values()), None))
              for order in changed & headers.keys()]

    ends = {order: _end_ms(_last_day(headers.get(order), sums[order])) for order in headers.keys() | sums.keys()}
    watermark = state.getCurrentWatermarkMs()
    open_orders = [order for order, end in ends.items() if end > watermark]
    if open_orders:
        known = [order for order in open_orders if order in headers]
        daily = [(order, day, *s) for order in open_orders for day, s in sums[order].items()]
        state.update((known, [headers[order][0] for order in known], [headers[order][1] for order in known],
                      *([row[k] for row in daily] for k in range(4))))
        state.setTimeoutTimestamp(min(ends[order] for order in open_orders))
    else:
        state.remove()
    if totals:
        yield pd.DataFrame(totals, columns=["order_id", "order_date", "customer_id", "line_count", "order_total"], dtype=object).astype(
            {"order_id": "int64", "customer_id": "int64", "line_count": "int64"})


def current_totals(warehouse: Warehouse) -> CurrentRows:
    return CurrentRows(warehouse, "ods_timely_order_totals", TARGET_SCHEMA, "order_id")


def start(spark: SparkSession, headers_dir: str, lines_dir: str, warehouse: Warehouse, checkpoint: str, files_per_trigger: int = 1000):
    """Start the stream with ``availableNow``: process what has landed, then stop."""
    target = current_totals(warehouse)

    def landed(schema: str, folder: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)

    totals = arrivals(landed(HEADER_SCHEMA, headers_dir), landed(LINE_SCHEMA, lines_dir)).withColumn(
        "order_group", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS))).groupBy("order_group").applyInPandasWithState(
        _update, TARGET_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return (totals.writeStream.outputMode("append").foreachBatch(target.write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def result(warehouse: Warehouse) -> DataFrame:
    return current_totals(warehouse).read()
