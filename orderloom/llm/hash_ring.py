"""Deals rows over shards with a consistent-hash ring whose shards have a bounded load.

Every shard owns many points on a ring.  A row belongs to the next point
clockwise from its key's hash; once that shard is full, the row goes on to the
next point of a shard with room.  Shards so stay balanced exactly, and when
their number changes most rows keep their place.

Rows are never walked one by one.  They are counted per arc between two points
(as many arcs as points, whatever the data), the overflow of whole arcs is
passed clockwise, and a row's rank within its arc then tells its shard and its
place there.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Points of each shard on the ring.
POINTS_PER_SHARD = 64


def _ring(spark: SparkSession, shards: int, points: int) -> list[tuple[int, int]]:
    """(position, shard) of every point, clockwise."""
    numbers = spark.range(shards * points).select(
        F.floor(F.col("id") / points).alias("shard"), F.xxhash64(F.lit("point"), "id").alias("at"))
    return sorted((r["at"], r["shard"]) for r in numbers.collect())


def overflow_plan(owners: list[int], counts: list[int], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, end rank, shard, first slot).

    Rows of an arc fill its owner first; all arcs do so before any overflow
    moves on.  ``capacity`` must hold all rows together.
    """
    load, plan, waiting = [0] * len(capacity), [], []

    def put(arc: int, start: int, end: int, shard: int) -> int:
        taken = min(end - start, capacity[shard] - load[shard])
        if taken > 0:
            plan.append((arc, start, start + taken, shard, load[shard]))
            load[shard] += taken
        return start + max(taken, 0)

    for arc, n in enumerate(counts):
        if (start := put(arc, 0, n, owners[arc])) < n:
            waiting.append((arc, start, n))
    for arc, start, end in waiting:
        step = arc
        while start < end:
            step = (step + 1) % len(owners)
            start = put(arc, start, end, owners[step])
    return plan


def _arc(position: Column, ring: list[tuple[int, int]]) -> Column:
    """Number of the first point at or after ``position``; past the last point the ring starts anew."""
    ats = [at for at, _ in ring]
    cells = 1 << 12
    shift = 64 - 12
    first = [bisect_left(ats, (cell << shift) - (1 << 63)) for cell in range(cells)]
    cell = (F.shiftright(position, shift) + cells // 2).cast("int")
    near = F.element_at(F.lit(first), cell + 1)
    most = max(b - a for a, b in zip(first, [*first[1:], len(ats)], strict=True))
    table = F.lit([*ats, *[(1 << 63) - 1] * (most + 1)])
    steps = [(F.element_at(table, near + 1 + k) < position).cast("int") for k in range(most)]
    return (sum(steps, near) % len(ats)).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, points: int = POINTS_PER_SHARD) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, their gapless number within the shard.

    Row counts of two shards differ by one at most.  ``key`` should tell rows
    apart: rows with equal keys have an undefined order among each other.  All
    rows and other columns stay.
    """
    spark = rows.sparkSession
    ring = _ring(spark, shards, points)
    placed = rows.drop("shard", "slot").withColumn("_at", F.xxhash64(F.col(key))).withColumn("_arc", _arc(F.col("_at"), ring))
    found = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}
    counts = [found.get(arc, 0) for arc in range(len(ring))]
    total = sum(counts)
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    plan = overflow_plan([shard for _, shard in ring], counts, capacity)
    by_arc: list[list[tuple[int, int, int]]] = [[] for _ in ring]
    for arc, start, _, shard, slot in plan:
        by_arc[arc].append((start, shard, slot - start))
    ranges = F.broadcast(spark.sql("SELECT * FROM VALUES " + ",".join(
        f"({arc}, array({','.join(f'struct({a}L,{b},{c}L)' for a, b, c in parts)}))" for arc, parts in enumerate(by_arc) if parts)
        + " AS plan(_of, _parts)")) if plan else None
    if ranges is None:
        return placed.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long")).drop("_at", "_arc")
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_arc").orderBy("_at", key)).cast("long") - 1)
    part = F.element_at(F.filter("_parts", lambda x: x["col1"] <= F.col("_rank")), -1)
    return (ranked.join(ranges, F.col("_arc") == F.col("_of")).withColumn("_part", part)
            .withColumn("shard", F.col("_part.col2")).withColumn("slot", F.col("_rank") + F.col("_part.col3"))
            .drop("_at", "_arc", "_rank", "_of", "_parts", "_part"))
