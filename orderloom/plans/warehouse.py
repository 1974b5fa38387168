"""Typed Parquet targets registered in the catalog, written only by atomic publishes.

Parquet tables cannot be updated in place, so every change is a publish:

* ``replace``: write a complete new snapshot into a fresh folder, then point
  the table at it with one ``ALTER TABLE ... SET LOCATION``.  Readers see the
  old or the new snapshot, never a mix; a failed write leaves the table as it
  was.  Superseded snapshot folders are left for a separate clean-up.
* ``publish_partitions``: for tables partitioned by day, write the new days
  with dynamic partition overwrite.  Spark stages the files and moves each
  day's folder into place at job commit, so a day is either absent or
  complete; a failed job publishes nothing.
* ``append``: add files to an unpartitioned table (job commit makes them
  visible together).

One writer per table is assumed.  Tables that must change together are kept by
``orderloom.plans.versions``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from orderloom.session import new_run_folder


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A catalog database whose tables live under one shared folder."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    @classmethod
    def for_run(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """A fresh database and folder for one run (targets start empty)."""
        root = new_run_folder(spark, purpose)
        return cls(spark, root, "orderloom_" + root.rsplit("-", 1)[-1])

    def ensure(self) -> "Warehouse":
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} LOCATION '{self.root}/_db'")
        return self

    def table(self, name: str, schema: StructType | str, partition_by: str | None = None) -> "Target":
        return Target(self, name, schema, partition_by)


class Target:
    """One typed table of a ``Warehouse``."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType | str, partition_by: str | None):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.qualified = f"{_quote(warehouse.database)}.{_quote(name)}"

    # -- catalog ---------------------------------------------------------------
    def _new_location(self) -> str:
        if self.partition_by:
            return f"{self.warehouse.root}/{self.name}"
        return f"{self.warehouse.root}/{self.name}/snapshot-{uuid.uuid4().hex[:12]}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(f"{self.warehouse.database}.{self.name}")

    def ensure(self) -> "Target":
        """Create the namespace and the empty typed table if absent."""
        self.warehouse.ensure()
        if self.exists():
            return self
        location = self._new_location()
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in self.schema.fields)
        part = f" PARTITIONED BY ({_quote(self.partition_by)})" if self.partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified} ({cols}) USING parquet{part} "
                       f"LOCATION '{location}'")
        return self

    def location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified}").where(
            F.col("col_name") == "Location").collect()
        return rows[0]["data_type"]

    def read(self) -> DataFrame:
        self.spark.sql(f"REFRESH TABLE {self.qualified}")
        return self.spark.table(self.qualified)

    # -- writes ----------------------------------------------------------------
    def conform(self, df: DataFrame) -> DataFrame:
        """Columns by name in table order, cast to the table's types.

        A column that ``df`` leaves out is filled with nulls, unless it is
        declared ``NOT NULL``; a column that the table lacks is refused.
        ``NOT NULL`` columns are checked inside the writing job itself: a null
        raises there, the job aborts and nothing is committed.
        """
        missing = [f.name for f in self.schema.fields if f.name not in df.columns and not f.nullable]
        unknown = [c for c in df.columns if c not in self.schema.names]
        if missing or unknown:
            raise ValueError(f"{self.name}: input lacks required columns {missing}, has unknown columns {unknown}")
        cols = []
        for f in self.schema.fields:
            c = (F.col(_quote(f.name)) if f.name in df.columns else F.lit(None)).cast(f.dataType)
            if not f.nullable:
                c = F.coalesce(c, F.raise_error(F.lit(f"{self.name}.{f.name} is NOT NULL")).cast(f.dataType))
            cols.append(c.alias(f.name))
        return df.select(*cols)

    def insert_by_position(self, df: DataFrame) -> None:
        """Append ``df``'s columns by position; the column count must match the table's."""
        if len(df.columns) != len(self.schema.fields):
            raise ValueError(f"{self.name}: {len(df.columns)} columns for a table of {len(self.schema.fields)}")
        self.append(df.toDF(*[f.name for f in self.schema.fields]))

    def delete_where(self, condition) -> None:
        """Remove the rows for which ``condition`` is true, as one unit.

        A row whose condition is unknown (null) is kept.  The surviving rows
        are written as a new snapshot and swapped in.
        """
        current = self.read()
        self.replace(current.where(~F.coalesce(condition, F.lit(False))))

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as the table's complete new content, as one unit."""
        self.ensure()
        if self.partition_by:
            raise ValueError("replace is for unpartitioned tables")
        location = self._new_location()
        self.conform(df).write.mode("errorifexists").parquet(location)
        self.spark.sql(f"ALTER TABLE {self.qualified} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified}")

    def append(self, df: DataFrame) -> None:
        """Append rows by column name; visible together at job commit."""
        self.ensure()
        if self.partition_by:
            raise ValueError("use publish_partitions for partitioned tables")
        self.conform(df).write.mode("append").parquet(self.location())
        self.spark.sql(f"REFRESH TABLE {self.qualified}")

    def publish_partitions(self, df: DataFrame, values, mode: str = "overwrite") -> None:
        """Publish the partitions ``values`` (exactly those present in ``df``).

        ``overwrite`` replaces exactly those partitions (dynamic overwrite);
        ``append`` adds files to them.  Either way each partition's new files
        become visible at job commit.  Few partitions are spread over tasks by
        their size, so that a large one is written by several; when there are
        more of them than shuffle partitions, each task writes a contiguous
        run.  Only the published values are then
        registered in the catalog, so no listing of the whole table is needed.
        """
        self.ensure()
        values = list(values)
        rows = self.conform(df)
        parallelism = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if len(values) > parallelism:
            rows = rows.repartitionByRange(parallelism, self.partition_by)
        else:
            rows = rows.hint("rebalance", self.partition_by)
        writer = rows.write.partitionBy(self.partition_by)
        if mode == "overwrite":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        elif mode == "append":
            writer = writer.mode("append")
        else:
            raise ValueError(mode)
        writer.parquet(self.location())
        for start in range(0, len(values), 500):
            specs = " ".join(f"PARTITION ({_quote(self.partition_by)} = '{v}')" for v in values[start:start + 500])
            self.spark.sql(f"ALTER TABLE {self.qualified} ADD IF NOT EXISTS {specs}")
        self.spark.sql(f"REFRESH TABLE {self.qualified}")

    def partition_values(self) -> list:
        """Values of the partition column registered in the catalog (published partitions)."""
        self.ensure()
        kind = next(f for f in self.schema.fields if f.name == self.partition_by).dataType.typeName()
        values = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified}").collect():
            raw = unquote(row[0].split("=", 1)[1])
            if kind == "date":
                values.append(dt.date.fromisoformat(raw))
            elif kind in ("integer", "long", "short", "byte"):
                values.append(int(raw))
            else:
                values.append(raw)
        return values
