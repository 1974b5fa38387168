import hashlib
import math
import random

from orderloom.llm.centroid_clusters import cluster_vectors
from tests.conftest import data_dir


def brute_force(rows, k, rounds, dimensions):
    kept = [(key, [math.floor(1024 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: [min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c)) for _, v in kept]
    for _ in range(rounds):
        of = assign()
        for c in range(len(centroids)):
            mine = [v for (_, v), a in zip(kept, of, strict=True) if a == c]
            centroids[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)] if mine else centroids[c]
    return sorted(((key, c, distance(v, centroids[c]), tuple(centroids[c])) for (key, v), c in zip(kept, assign(), strict=True)), key=str)


def check(df, k, rounds, dimensions):
    out = cluster_vectors(df, k, rounds, dimensions).collect()
    got = sorted(((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in out), key=str)
    assert got == brute_force([(r.vec_id, r.embedding) for r in df.collect()], k, rounds, dimensions)
    assert all(r.inertia == sum(x[2] for x in got) and r.cluster_inertia == sum(x[2] for x in got if x[1] == r.cluster) for r in out)


def test_ties_odd_vectors_and_repeated_rows(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.0, -0.5, 0.0, 0.25, 1.0]) for _ in range(3)], "kept") for i in range(200)]
    rows += [(300, None, "x"), (301, [1.0, 2.0], "x"), (302, [1.0, None, 2.0], "x"), (303, [float("nan"), 1.0, 1.0], "x"),
             (304, [float("inf"), 1.0, 1.0], "x"), (None, [0.1, 0.2, 0.3], None), *rows[:9]]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster string").repartition(5)
    check(df, 7, 4, 3)
    check(df.limit(4), 7, 2, 3)
    assert cluster_vectors(df.limit(0), dimensions=3).count() == 0


def test_corpus_vectors(spark):
    check(spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet"), 8, 10, 64)
