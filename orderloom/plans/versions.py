"""Tables that change together: one small table names the files that are current.

Every write goes to a new run folder that nobody reads yet.  Publishing replaces
the list of current runs with one catalog statement, so readers see all tables of
one version, and a job that stops before leaves every table as it was.  A table
kept by day also lists which days of a run are current: purging a day takes it off
the list, and replacing one writes that day only.  No other file is touched.

One writer at a time is assumed; a change that started from an older version is
refused.  Files of earlier versions stay until they are cleaned up separately.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.plans.warehouse import Warehouse

CURRENT_SCHEMA = "table_name string NOT NULL, run string NOT NULL, day date"


class StaleVersion(RuntimeError):
    """Another change was published since this one began."""


class Versions:
    """The current version of a group of tables in a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str = "current_version"):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.current = warehouse.table(name, CURRENT_SCHEMA)

    def table(self, name: str, schema: StructType | str, day: str | None = None) -> "VersionedTable":
        """A table of the group; ``day`` names the date column that it is kept by."""
        return VersionedTable(self, name, schema, day)

    def change(self) -> "Change":
        return Change(self)


class VersionedTable:
    def __init__(self, versions: Versions, name: str, schema: StructType | str, day: str | None):
        self.versions = versions
        self.spark = versions.spark
        self.name = name
        self.day = day
        self.typed = versions.warehouse.table(name, schema)
        self.folder = f"{versions.warehouse.root}/{name}"

    def ensure(self) -> "VersionedTable":
        """Create the namespace and an empty first version if absent."""
        self.versions.current.ensure()
        return self

    def _runs(self) -> dict[str, set[dt.date | None]]:
        """Current runs with their days; one small row per run and day."""
        self.ensure()
        runs = defaultdict(set)
        for r in self.versions.current.read().where(F.col("table_name") == self.name).collect():
            runs[r.run].add(r.day)
        return runs

    def days(self) -> set[dt.date | None]:
        return set().union(*self._runs().values())

    def read(self) -> DataFrame:
        """The table's current rows; a later publish doesn't change what this DataFrame reads."""
        runs, schema = self._runs(), self.typed.schema
        if not runs:
            return self.spark.createDataFrame([], schema)
        rows = (self.spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).option("basePath", self.folder)
                .parquet(*(f"{self.folder}/run={run}" for run in sorted(runs))))
        if self.day:
            rows = rows.where(" OR ".join(f"run = '{run}' AND {self._is_one_of(days)}" for run, days in runs.items()))
        return rows.select(*schema.names)

    def written(self, run: str) -> DataFrame:
        """The rows of one run, published or not."""
        return self.spark.read.schema(self.typed.schema).parquet(f"{self.folder}/run={run}")

    def _is_one_of(self, days: set[dt.date | None]) -> str:
        dated = ", ".join(f"DATE'{d}'" for d in sorted(days - {None}))
        tests = [f"`{self.day}` IN ({dated})"] if dated else []
        return f"({' OR '.join([*tests, f'`{self.day}` IS NULL'] if None in days else tests)})"


class Change:
    """Writes to several tables that become visible together, or not at all."""

    def __init__(self, versions: Versions):
        self.versions = versions
        versions.current.ensure()
        self.base = versions.current.location()
        self.entries = {tuple(r) for r in versions.current.read().collect()}

    def _write(self, table: VersionedTable, rows: DataFrame) -> str:
        run = f"r{uuid.uuid4().hex[:12]}"
        rows = table.typed.conform(rows)
        if table.day:
            # neighbouring days share a file, so that a scan for some days skips most files
            order = [table.day, rows.columns[0]]
            rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        rows.write.mode("errorifexists").parquet(f"{table.folder}/run={run}")
        return run

    def replace(self, table: VersionedTable, rows: DataFrame) -> DataFrame:
        """``rows`` are the table's whole new content; returns them as written."""
        run = self._write(table, rows)
        self.drop_days(table, lambda day: True)
        self.entries.add((table.name, run, None))
        return table.written(run)

    def add(self, table: VersionedTable, rows: DataFrame) -> DataFrame:
        """``rows`` come on top of the table's content; returns them as written."""
        run = self._write(table, rows)
        self.entries.add((table.name, run, None))
        return table.written(run)

    def put_days(self, table: VersionedTable, rows: DataFrame, days: Iterable[dt.date | None], keep: bool = False) -> None:
        """``rows`` are the new content of ``days`` (all days in them), or come on top of it with ``keep``."""
        days = set(days)
        if not days:
            return
        run = self._write(table, rows)
        if not keep:
            self.drop_days(table, days.__contains__)
        self.entries |= {(table.name, run, day) for day in days}

    def drop_days(self, table: VersionedTable, gone: Callable[[dt.date | None], bool]) -> None:
        self.entries = {e for e in self.entries if e[0] != table.name or not gone(e[2])}

    def publish(self) -> None:
        """Make all writes of this change current."""
        current = self.versions.current
        if current.location() != self.base:
            raise StaleVersion(f"{current.qualified} was published by another job meanwhile")
        current.replace(self.versions.spark.createDataFrame(sorted(self.entries, key=str), CURRENT_SCHEMA).coalesce(1))
