"""Clusters vectors around centroids with whole numbers only, so that every run gives the same result.

Vectors are scaled and rounded down to integers.  A vector finds its nearest
centroid in a tournament: for two centroids, the sign of one linear function,
whose normal and threshold are computed once per round, tells which is nearer,
so k - 1 such tests leave the winner, and only its distance is worked out.  Each
task sends one sum per centroid, whatever the number of its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderloom.session import cut_lineage

#: Scaled components must stay below this, so that distances and tests fit in 64 bits.
MAX_COMPONENT = 2**26


class Bisectors(NamedTuple):
    """For centroids a < b, a vector x is nearer to b exactly if ``normals[a, b] @ x > thresholds[a, b]``."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray


def bisectors(centroids: np.ndarray) -> Bisectors:
    squares = (centroids * centroids).sum(axis=1)
    return Bisectors(centroids, 2 * (centroids[None, :] - centroids[:, None]), squares[None, :] - squares[:, None])


def nearest(vectors: np.ndarray, b: Bisectors) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller on a tie) and the squared distance to it."""
    winner = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(b.centroids)):
        side = np.einsum("ij,ij->i", vectors, b.normals[winner, rival])
        winner[side > b.thresholds[winner, rival]] = rival
    apart = vectors - b.centroids[winner]
    return winner, np.einsum("ij,ij->i", apart, apart)


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per centroid: number, component sums and summed distance of the vectors nearest to it."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = bisectors(centroids)
        counts, totals, spread = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), dimensions)
            winner, distance = nearest(x, tests)
            np.add.at(counts, winner, 1)
            np.add.at(totals, winner, x)
            np.add.at(spread, winner, distance)
        yield pa.record_batch({"cluster": np.arange(k, dtype=np.int32), "size": counts, "inertia": spread,
                               "total": pa.array(totals.tolist(), pa.list_(pa.int64()))})

    parts = vectors.select("vector").mapInArrow(sums, "cluster int, size bigint, inertia bigint, total array<bigint>")
    rows = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.sum("inertia").alias("inertia"), *(
        F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(dimensions))).collect()
    counts, spread, totals = [0] * k, [0] * k, [[0] * dimensions for _ in range(k)]
    for r in rows:
        counts[r.cluster], spread[r.cluster] = r["size"], r.inertia
        totals[r.cluster] = [int(r[f"t{i}"]) for i in range(dimensions)]
    return counts, totals, spread


def _scaled(vector: Column, scale: int) -> Column:
    whole = lambda x: F.floor(x.cast("double") * scale)
    return F.transform(vector, lambda x: F.when(F.abs(whole(x)) < MAX_COMPONENT, whole(x).cast("int")).otherwise(
        F.raise_error(F.lit(f"a component isn't below {MAX_COMPONENT} after scaling")).cast("int")))


def cluster_vectors(table: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows of ``table`` with ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Rows whose vector hasn't exactly ``dimensions`` components, or holds a null
    or non-finite one, are left out; all others stay, with their other columns
    (given columns of the five names are replaced).  Components count as
    ``floor(scale * x)``.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``seed:vec_id``; with fewer vectors there are fewer clusters, with none the
    result is empty.  A null id counts as an empty one, and rows with the same id
    are ordered by their components.  Each round assigns all vectors, ties going to
    the smaller cluster number, and moves every centroid to the rounded-down mean
    of its vectors; a centroid without vectors stays.  ``distance`` is squared;
    the two inertias are its sums over the cluster and over all rows.

    Every task keeps ``k * k * dimensions`` numbers.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in table.columns))
    given = F.col("row")[vector]
    unusable = F.exists(given, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = cut_lineage(table.select(row.alias("row")).where((F.size(given) == dimensions) & ~unusable)
                       .withColumn("vector", _scaled(given, scale)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row")[vec_id].cast("string"), F.lit("")))
    first = kept.select(F.sha2(name, 256).alias("hash"), "vector").orderBy("hash", "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    spread = [0] * len(centroids)
    for step in range(rounds + 1 if len(centroids) else 0):
        counts, totals, spread = _cluster_sums(kept, centroids)
        if step < rounds:
            centroids = np.array([[t // n for t in total] if n else old for n, total, old in
                                  zip(counts, totals, centroids.tolist(), strict=True)], np.int64)

    def assign(vectors: pa.Array) -> pa.Array:
        winner, distance = nearest(_matrix(vectors, dimensions), bisectors(centroids))
        return pa.StructArray.from_arrays([pa.array(winner.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    place = F.arrow_udf(assign, "struct<cluster:int,distance:bigint>")
    clusters = table.sparkSession.createDataFrame(
        [(c, int(spread[c]), int(sum(spread)), centroids[c].tolist()) for c in range(len(centroids))],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    results = ("cluster", "distance", "cluster_inertia", "inertia", "centroid")
    placed = kept.select("row", place("vector").alias("place")).select("row", "place.cluster", "place.distance")
    return placed.join(F.broadcast(clusters), "cluster").select(
        *(F.col("row")[c].alias(c) for c in table.columns if c not in results), *results)
