"""Loading order totals into the ``ods_orders`` target, one calendar day at a time.

Every day is its own all-or-nothing load: the day's orders are totalled, the
totals are checked (an order without a priced line, or a total outside the
``int`` range, fails the day), and only days that pass are published.  Many
days load in one pass: totals for all requested days are computed once and
staged in the shared checkpoint folder, the per-day checks are one small
aggregate over the staged rows, and the passing days are published together
as one new version of the target.

Loads, purge, window refresh and restatement all work on the same target.  It
lists its days, so a purge only takes days off the list, and a refresh writes
the days of its window; the files of all other days stay as they are.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderloom.operators.totals import int_total, order_totals, total_problem
from orderloom.plans.versions import VersionedTable, Versions
from orderloom.plans.warehouse import Target, Warehouse
from orderloom.session import cut_lineage
from orderloom.sources.extracts import order_headers, order_lines

log = logging.getLogger(__name__)

ORDER_TOTALS_COLUMNS = ["order_id", "order_date", "order_total", "customer_id"]
# Kept by day, so that a day is published and read as a unit.
DAILY_SCHEMA = ("order_id bigint NOT NULL, order_date timestamp_ntz NOT NULL, order_total int NOT NULL, "
                "customer_id bigint NOT NULL, order_day date")
STATUS_SCHEMA = ("order_day date, status string, row_count bigint, reason string, "
                 "run_id string, recorded_at timestamp_ntz")


class LoadError(RuntimeError):
    """A load that published nothing; ``statuses`` says why, per day."""

    def __init__(self, message: str, statuses=None):
        super().__init__(message)
        self.statuses = statuses or []


@dataclass(frozen=True)
class DayStatus:
    order_day: dt.date
    status: str          # loaded | failed | refused | skipped
    row_count: int
    reason: str | None = None


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def daily_target(warehouse: Warehouse, name: str = "ods_orders", schema: str = DAILY_SCHEMA) -> VersionedTable:
    """The order totals table; ``schema`` may allow nulls where a target takes over older rows."""
    return Versions(warehouse).table(name, schema, day="order_day")


def status_target(warehouse: Warehouse, name: str = "ods_order_load_status") -> Target:
    return warehouse.table(name, STATUS_SCHEMA)


def totals_for_days(spark: SparkSession, source_dir: str, days=None, between=None,
                    missing: str = "error") -> DataFrame:
    """Totals of every order on the given days, with a ``problem`` column.

    ``days`` is a list of dates, ``between`` an inclusive ``(first, last)``
    pair, and neither means every day.  The day filter is applied to the
    header scan (pushed into Parquet); lines are then restricted to those
    orders with a semi join before their copies are removed.
    """
    where = None
    if days is not None:
        where = F.col("order_date").isin([_as_date(d) for d in days])
    elif between is not None:
        where = F.col("order_date").between(F.lit(_as_date(between[0])), F.lit(_as_date(between[1])))
    headers = order_headers(spark, source_dir, "order_date", "customer_id", where=where)
    lines = order_lines(spark, source_dir, "order_id", "quantity", "unit_price",
                        orders=headers if where is not None else None)
    totals = order_totals(headers, lines)
    return totals.select(
        "order_id",
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        int_total(missing).alias("order_total"),
        "customer_id",
        F.col("order_date").alias("order_day"),
        total_problem(missing).alias("problem"),
    )


def _day_checks(staged: DataFrame) -> list[DayStatus]:
    """One status per staged day: failed when any order has a problem."""
    rows = staged.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("problem") == "no_priced_line", 1).otherwise(0)).alias("no_price"),
        F.sum(F.when(F.col("problem") == "out_of_range", 1).otherwise(0)).alias("out_of_range"),
    ).collect()
    out = []
    for r in rows:
        reasons = []
        if r["no_price"]:
            reasons.append(f"{r['no_price']} order(s) without a priced line")
        if r["out_of_range"]:
            reasons.append(f"{r['out_of_range']} total(s) outside the int range")
        if reasons:
            out.append(DayStatus(r["order_day"], "failed", 0, "; ".join(reasons)))
        else:
            out.append(DayStatus(r["order_day"], "loaded", r["n"]))
    return out


def storable_days(spark: SparkSession, source_dir: str) -> tuple[DataFrame, list[dt.date]]:
    """Strict totals of the whole history without the days that have a problem, and the days that are left."""
    staged = cut_lineage(totals_for_days(spark, source_dir))
    checks = _day_checks(staged)
    failed = [s.order_day for s in checks if s.status == "failed"]
    return staged.where(~F.col("order_day").isin(failed)).drop("problem"), [s.order_day for s in checks if s.status == "loaded"]


def record_statuses(spark: SparkSession, target: Target, statuses, run_id: str) -> None:
    """Append one row per day to the load status table."""
    if not statuses:
        return
    now = dt.datetime.now().replace(microsecond=0)
    rows = [(s.order_day, s.status, s.row_count, s.reason, run_id, now) for s in statuses]
    target.append(spark.createDataFrame(rows, STATUS_SCHEMA))


def _unrecorded(target: VersionedTable, status_table: Target, days) -> list[DayStatus]:
    """``loaded`` for published days without a final status: their load stopped before it could record one."""
    days = set(days) - {r.order_day for r in final_statuses(status_table).select("order_day").collect()}
    if not days:
        return []
    rows = target.read().where(F.col("order_day").isin(days)).groupBy("order_day").count().collect()
    return [DayStatus(r.order_day, "loaded", r["count"]) for r in rows]


def load_days(spark: SparkSession, source_dir: str, target: VersionedTable, days=None,
              missing: str = "error", on_existing: str = "error", status_table: Target | None = None,
              run_id: str = "") -> list[DayStatus]:
    """Load order totals for ``days`` (all days when None), each day all or nothing.

    ``on_existing``: ``error`` refuses a day already in the target (reported as
    ``refused``), ``skip`` passes over it (``skipped``), ``append`` loads it
    again.  Days with no orders load nothing and report ``loaded`` with 0 rows.
    """
    target.ensure()
    statuses: list[DayStatus] = []
    requested = None if days is None else sorted({_as_date(d) for d in days})
    present: set[dt.date] = set()
    if on_existing in ("error", "skip"):
        present = target.days() - {None}
    elif on_existing != "append":
        raise ValueError(f"on_existing must be 'error', 'skip' or 'append', not {on_existing!r}")
    if present:
        kind = "refused" if on_existing == "error" else "skipped"
        if requested is None:
            statuses += [DayStatus(d, kind, 0, "already loaded") for d in sorted(present)]
        else:
            statuses += [DayStatus(d, kind, 0, "already loaded") for d in requested if d in present]
            requested = [d for d in requested if d not in present]
        if on_existing == "skip" and status_table is not None:
            record_statuses(spark, status_table, _unrecorded(target, status_table, [s.order_day for s in statuses]), run_id)
    if requested is not None and not requested:
        if status_table is not None:
            record_statuses(spark, status_table, statuses, run_id)
        return statuses

    staged = totals_for_days(spark, source_dir, days=requested, missing=missing)
    if requested is None and present:
        # one row per calendar day already published: a bounded list, broadcast
        done = spark.createDataFrame([(d,) for d in sorted(present)], "order_day date")
        staged = staged.join(F.broadcast(done), "order_day", "left_anti")
    staged = cut_lineage(staged)
    checks = _day_checks(staged)
    seen = {s.order_day for s in checks}
    if requested is not None:
        checks += [DayStatus(d, "loaded", 0) for d in requested if d not in seen]
    good = sorted(s.order_day for s in checks if s.status == "loaded" and s.row_count > 0)
    if good:
        # one row per passing calendar day: a bounded list, broadcast
        good_days = spark.createDataFrame([(d,) for d in good], "order_day date")
        publish = staged.join(F.broadcast(good_days), "order_day", "left_semi")
        change = target.versions.change()
        change.put_days(target, publish.drop("problem"), good, keep=on_existing == "append")
        change.publish()
    statuses += checks
    statuses.sort(key=lambda s: s.order_day)
    for s in statuses:
        if s.status != "loaded":
            log.warning("order load %s %s: %s", s.order_day, s.status, s.reason)
    if status_table is not None:
        record_statuses(spark, status_table, statuses, run_id)
    return statuses


def daily_load(spark: SparkSession, source_dir: str, target: VersionedTable, day, missing: str = "error",
               on_existing: str = "error") -> DayStatus:
    """Load one day; raise ``LoadError`` (nothing written) when it cannot load."""
    status = load_days(spark, source_dir, target, [day], missing=missing, on_existing=on_existing)[0]
    if status.status != "loaded":
        raise LoadError(f"load of {status.order_day} {status.status}: {status.reason}", [status])
    return status


def refresh_window(spark: SparkSession, source_dir: str, target: VersionedTable, day, days: int = 7,
                   overlap: str = "append", missing: str = "zero") -> int:
    """Purge rows before ``day`` and load totals for ``day`` .. ``day + days``, as one unit.

    ``overlap='append'`` keeps target rows already in the window, so they
    appear twice; ``'replace'`` drops them so
    that refreshing twice equals refreshing once.  Rows after the window and
    rows without a date stay, in the files they are in.  On any failed check
    ``LoadError`` is raised and the target is unchanged.
    """
    if overlap not in ("append", "replace"):
        raise ValueError(f"overlap must be 'append' or 'replace', not {overlap!r}")
    start = _as_date(day)
    end = start + dt.timedelta(days=days)
    fresh = cut_lineage(totals_for_days(spark, source_dir, between=(start, end), missing=missing))
    found = fresh.groupBy("order_day", "problem").count().collect()
    bad = [r for r in found if r.problem]
    if bad:
        raise LoadError("window refresh refused: " + ", ".join(f"{r['count']} {r.problem} on {r.order_day}" for r in bad))
    change = target.versions.change()
    change.drop_days(target, lambda d: d is not None and (d < start or overlap == "replace" and d <= end))
    change.put_days(target, fresh.drop("problem"), {r.order_day for r in found}, keep=True)
    change.publish()
    return sum(r["count"] for r in found)


def purge_before(target: VersionedTable, day) -> None:
    """Take all days before ``day`` off ``target``; rows without a date are kept."""
    change = target.versions.change()
    change.drop_days(target, lambda d: d is not None and d < _as_date(day))
    change.publish()


def reload_days(spark: SparkSession, source_dir: str, target: VersionedTable, days: DataFrame,
                missing: str = "zero") -> list[DayStatus]:
    """Replace the totals of ``days`` (a table with ``order_date``), each day whole or not at all.

    A day that fails its checks keeps the rows it had.  Other days aren't touched.
    """
    wanted = [r.order_date for r in days.select("order_date").distinct().collect()]
    staged = cut_lineage(totals_for_days(spark, source_dir, days=wanted, missing=missing))
    checks = _day_checks(staged)
    failed = [s.order_day for s in checks if s.status == "failed"]
    change = target.versions.change()
    change.put_days(target, staged.where(~F.col("order_day").isin(failed)).drop("problem"),
                    {s.order_day for s in checks} - set(failed))
    change.publish()
    return checks


def resume_days(spark: SparkSession, source_dir: str, target: VersionedTable, days=None, missing: str = "error",
                status_table: Target | None = None, run_id: str = "") -> list[DayStatus]:
    """Restart a multi-day load: days already published are skipped, the rest load.

    A run stopped mid-write leaves only files that no version names, so readers
    ignore them.  Rerunning any number of times converges to the result of one
    uninterrupted run.
    """
    return load_days(spark, source_dir, target, days, missing=missing, on_existing="skip",
                     status_table=status_table, run_id=run_id)


def final_statuses(status_table: Target) -> DataFrame:
    """The latest recorded status per day (a skipped day keeps its earlier outcome)."""
    rows = status_table.ensure().read()
    decisive = rows.where(F.col("status") != "skipped")
    return decisive.groupBy("order_day").agg(
        F.max_by(F.struct("status", "row_count", "reason", "run_id"), F.struct("recorded_at", "run_id")).alias("s")
    ).select("order_day", "s.*")
