from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import hash_ring


@pytest.mark.parametrize("n", [0, 1, 23, 24, 25, 1000])
def test_shards_are_even_and_slots_gapless(spark, n):
    rows = hash_ring.assign_shards(spark.range(n).withColumn("shard", F.lit("old")), "id", 24).collect()
    counts = Counter(r.shard for r in rows)
    assert sum(counts.values()) == n and max(counts.values(), default=0) - min(counts[s] for s in range(24)) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(24) for k in range(counts[s])]


def test_most_rows_stay_when_a_shard_is_added(spark):
    before = {r.id: r.shard for r in hash_ring.assign_shards(spark.range(4000), "id", 24).collect()}
    after = {r.id: r.shard for r in hash_ring.assign_shards(spark.range(4000), "id", 25).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.5 * len(before)


def test_arcs_equal_a_plain_search(spark):
    ring = hash_ring._ring(spark, 5, 16)
    rows = spark.range(3000).withColumn("at", F.xxhash64("id")).union(spark.createDataFrame([(-1, ring[3][0]), (-2, ring[-1][0] + 1)], "id bigint, at bigint"))
    for r in rows.withColumn("arc", hash_ring._arc(F.col("at"), ring)).collect():
        assert r.arc == next((k for k, (at, _) in enumerate(ring) if at >= r.at), 0)


def test_null_and_equal_keys_all_get_a_place(spark):
    rows = hash_ring.assign_shards(spark.createDataFrame([(None,)] * 50 + [("a",)] * 50, "key string"), "key", 3).collect()
    assert Counter(r.shard for r in rows) == {0: 34, 1: 33, 2: 33}
    assert len({(r.shard, r.slot) for r in rows}) == 100
