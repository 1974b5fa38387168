"""Session-level helpers: shared scratch folders and lineage cuts.

Jobs that write targets or stage intermediate results need a folder every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only when it is unset (a bare local session) is the folder given to
``setCheckpointDir`` used, or one below the SQL warehouse.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: With this setting, Spark deletes shuffle files when a query ends rather than when its plan is garbage-collected.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, for staged tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_orderloom_shared"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/orderloom-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used where a result is read more than once (validate, then publish) so the
    expensive part runs once and a lost executor does not force recomputation
    from the raw extracts.  Unlike ``DataFrame.checkpoint``, which evaluates
    the plan once to count and again to save, the write evaluates it once.
    Nothing needs the shuffle files once the table is written, so they go at once.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/orderloom-staging/{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    staged = spark.read.schema(df.schema).parquet(path)
    _staged_folders[staged] = path
    return staged


def discard_staged(*tables: DataFrame) -> None:
    """Delete tables that ``cut_lineage`` wrote in this run and that nothing reads any more."""
    for table in tables:
        hadoop = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
        path = hadoop.Path(_staged_folders.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_id() -> str:
    return uuid.uuid4().hex[:12]
