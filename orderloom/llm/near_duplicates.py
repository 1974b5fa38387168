"""Classes of near-duplicate texts, found by Order MinHash and confirmed by alignment.

Texts are sequences of five-word runs, each labelled with how often it has
occurred before.  A sketch takes the few runs with the smallest hashes and keeps
them in text order, so that two texts share it only if they share those runs in
the same order.  Texts that share one of several sketches are candidates.

Exact copies count once from the start.  All texts that share a sketch meet under
the one among them that shares most sketches with others, as the original of many
edited copies does, and are aligned with it first.  Only those that end up in
different classes are compared further.  Before two texts are aligned, the number
of runs that they have in common is counted, for one text and all others at a time.
A large group is dealt out in blocks, so that no task holds more than a part of it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from orderloom.llm.batches import equal_rows
from orderloom.llm.words import LOWER_ASCII, NOT_ALPHANUMERIC, Words, mix, split_words, text_groups
from orderloom.session import cut_lineage

RUN = 5
MIN_SIMILARITY = 0.8
#: With 16 sketches of 3 runs, texts at the least similarity share none with a probability of 0.00001.
SKETCHES = 16
RUNS_PER_SKETCH = 3
#: A group with more bytes of text is compared in blocks of about this size.
BLOCK_BYTES = 4_000_000
#: Small groups are read together until they have so many texts.
TEXTS_AT_ONCE = 256
#: What a text does in a block: it is compared first, with all others if still apart from the first, or only by others.
LEADS, COMPARES, WAITS = range(3)


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the labelled runs of all texts, and where each text's runs begin (a short text is one run)."""
    counts, text_of = words.counts, words.text_of
    if not len(words.hashes):
        return np.zeros(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    padded = np.concatenate([words.hashes, np.zeros(RUN - 1, np.uint64)])
    owner = np.concatenate([text_of, np.full(RUN - 1, -1)])
    n = len(words.hashes)
    hashes = np.zeros(n, np.uint64)
    for k in range(RUN):
        hashes = mix(hashes + np.where(owner[k:k + n] == text_of, padded[k:k + n], np.uint64(k)))
    place = np.arange(n) - words.first[text_of]
    keep = place < np.maximum(1, counts[text_of] - RUN + 1)
    hashes, owner = hashes[keep], text_of[keep]
    keys = hashes ^ mix(owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    at = np.arange(len(order))
    label = np.empty(len(order), np.uint64)
    label[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(hashes + label * np.uint64(0x9E3779B97F4A7C15)), np.searchsorted(owner, np.arange(len(counts) + 1))


def _sketches(runs: np.ndarray, first: np.ndarray) -> list[list[int]]:
    counts = np.diff(first)
    filled = np.flatnonzero(counts)
    out: list[list[int]] = [[] for _ in counts]
    if not len(filled):
        return out
    starts, lengths = first[filled], counts[filled]
    segment = np.repeat(np.arange(len(filled)), lengths)
    found = np.empty((len(filled), SKETCHES), np.uint64)
    for k in range(SKETCHES):
        hashes = mix(runs ^ np.uint64((k + 1) * 0xA24BAED4963EE407 % 2**64))
        places = np.full((len(filled), RUNS_PER_SKETCH), len(runs))
        for j in range(RUNS_PER_SKETCH):
            least = np.minimum.reduceat(hashes, starts)
            at = np.flatnonzero((hashes == least[segment]) & (hashes != np.uint64(2**64 - 1)))
            places[segment[at], j] = at
            hashes[at] = np.uint64(2**64 - 1)
        places.sort(axis=1)
        sketch = np.full(len(filled), np.uint64(k))
        padded = np.append(runs, np.uint64(0))
        for j in range(RUNS_PER_SKETCH):
            sketch = mix(sketch * np.uint64(0x9E3779B97F4A7C15) + padded[places[:, j]])
        found[:, k] = sketch
    for row, sketches in zip(filled.tolist(), found.view(np.int64).tolist(), strict=True):
        out[row] = sketches
    return out


def _runs_of_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return _runs(split_words([t.translate(LOWER_ASCII) for t in texts], NOT_ALPHANUMERIC))


def order_sketches(texts: pa.Array) -> pa.Array:
    """The sketches of each text; a text without words has none."""
    return pa.array([row for group in text_groups(texts) for row in _sketches(*_runs_of_texts(group))], pa.list_(pa.int64()))


def _increasing(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    if np.all(places[1:] > places[:-1]):
        return len(places)
    tails: list[int] = []
    for place in places.tolist():
        at = bisect_left(tails, place)
        tails[at:at + 1] = [place]
    return len(tails)


def _aligned(a: np.ndarray, b: np.ndarray) -> float:
    """Share of runs that two texts have in common in the same order, within the band that the least similarity allows.

    Each labelled run occurs once in a text, so the best alignment is the
    longest increasing sequence of places.
    """
    if not len(a) or not len(b) or min(len(a), len(b)) < MIN_SIMILARITY * max(len(a), len(b)):
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = np.abs(in_a - in_b) <= (1 - MIN_SIMILARITY) * (len(a) + len(b))
    order = np.argsort(in_a[band])
    common = _increasing(in_b[band][order])
    return common / (len(a) + len(b) - common)


def align(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarity of each pair of texts, 0 to 1."""
    out = []
    for row in range(0, len(left), 50):
        sides = [side.slice(row, 50).cast(pa.large_binary()).to_pylist() for side in (left, right)]
        runs, first = _runs_of_texts([t or b"" for side in sides for t in side])
        n = len(sides[0])
        out += [_aligned(runs[first[k]:first[k + 1]], runs[first[n + k]:first[n + k + 1]]) for k in range(n)]
    return pa.array(out, pa.float64())


def _connections(runs: np.ndarray, first: np.ndarray, roles: np.ndarray, classes: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs that connect the texts of a block as all its similar pairs would; ``classes`` tells which are connected already."""
    sizes, classes, found = np.diff(first), classes.copy(), []
    codes = np.unique(runs, return_inverse=True)[1]
    has = np.zeros(len(runs), bool)
    for x in np.flatnonzero(roles != WAITS).tolist():
        if x and roles[0] == LEADS and classes[x] == classes[0] or (classes == classes[x]).all():
            continue
        own = slice(first[x], first[x + 1])
        has[codes[own]] = True
        common = np.add.reduceat(has[codes], first[:-1], dtype=np.int64)
        has[codes[own]] = False
        enough = common >= MIN_SIMILARITY / (1 + MIN_SIMILARITY) * (sizes[x] + sizes) - 1e-6
        others = np.flatnonzero(enough & (classes != classes[x]))
        for y in others[np.argsort(-common[others], kind="stable")].tolist():
            if classes[y] != classes[x] and _aligned(runs[own], runs[first[y]:first[y + 1]]) >= MIN_SIMILARITY:
                found.append((x, y))
                classes[classes == classes[y]] = classes[x]
    return found


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of ids from rows (block, role, class, id, text) that come sorted by block and role."""
    for rows in equal_rows(batches, "block", rows=TEXTS_AT_ONCE):
        parts = [_runs_of_texts(texts) for texts in text_groups(rows.column("text"))]
        runs = np.concatenate([part for part, _ in parts])
        first = np.append(0, np.cumsum(np.concatenate([np.diff(starts) for _, starts in parts])))
        block, roles, classes = (rows.column(name).to_numpy() for name in ("block", "role", "class"))
        borders = np.flatnonzero(np.diff(block)) + 1
        pairs = []
        for start, end in zip([0, *borders.tolist()], [*borders.tolist(), len(block)], strict=True):
            own = first[start:end + 1]
            pairs += [(start + x, start + y) for x, y in _connections(runs[own[0]:own[-1]], own - own[0], roles[start:end], classes[start:end])]
        if pairs:
            ids = rows.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(side)) for side in zip(*pairs, strict=True)], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(id, class_id) for every id in ``links`` (a, b): the smallest id that it is connected to.

    Every id repeatedly takes the smallest class among its neighbours and then
    its class's own class, until nothing changes.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    classes = cut_lineage(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("class_id")))
    while True:
        near = (edges.join(classes.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("class_id").alias("near")))
        lower = classes.join(near, "id").select("id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("via"))
        up = classes.select(F.col("id").alias("via"), F.col("class_id").alias("class_id"))
        new = cut_lineage(lower.join(up, "via").select("id", "old", "class_id"))
        classes = new.select("id", "class_id")
        if new.where("old <> class_id").isEmpty():
            return classes


def _similar(blocks: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (a, b) between the texts of each block: (leader, part, other, role, class, id)."""
    schema = T.StructType([T.StructField(side, rows.schema["id"].dataType) for side in ("a", "b")])
    # always a merge join: tables of all sizes take the same way, and no list of ids is sent to every executor
    texts = blocks.hint("merge").join(rows, "id").select(F.xxhash64("leader", "part", "other").alias("block"), "role", "class", "id", "text")
    return cut_lineage(texts.repartition("block").sortWithinPartitions("block", "role").mapInArrow(_links, schema))


def _blocks(size: str) -> Column:
    return F.ceil(F.sum(size) / BLOCK_BYTES).cast("int")


def _between_blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Blocks for ``_similar`` in which texts that are apart from their leader meet those of all other blocks."""
    main = classes.select(F.col("id").alias("leader"), F.col("class_id").alias("main"))
    known = (members.join(classes, "id", "left").join(main, "leader", "left").withColumn("class_id", F.coalesce("class_id", "id"))
             .withColumn("apart", F.col("class_id") != F.coalesce("main", "leader")))
    known = cut_lineage(known.select("leader", "id", "size", "blocks", "part", "apart", F.xxhash64("class_id").alias("class")))
    apart = known.where("apart")
    known = known.join(apart.groupBy("leader").agg(_blocks("size").alias("others")), "leader")
    columns = ["leader", "part", "other", "role", "class", "id"]
    comparing = (known.where("apart").withColumn("other", F.pmod(F.xxhash64("id", F.lit(1)), "others").cast("int"))
                 .withColumn("own", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .where("part <> own").withColumn("role", F.lit(COMPARES)))
    waiting = known.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))).withColumn("role", F.lit(WAITS))
    return comparing.select(columns).union(waiting.select(columns))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``class_id``, the smallest key of its near-duplicates.

    ``key`` must be unique.  Texts are similar if four fifths of their five-word
    runs match in order; classes are what such pairs connect.  Texts without
    words, null and empty ones included, are only copies of equal texts (null
    counts as empty).
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), value.alias("text"))
    marked = cut_lineage(rows.select("id", F.md5(F.col("text").cast("binary")).alias("copy"), F.octet_length("text").alias("size"),
                                     F.arrow_udf(order_sketches, "array<bigint>")("text").alias("sketches")))
    texts = cut_lineage(marked.groupBy("copy").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("sketches").alias("sketches")))
    members = texts.select("id", "size", F.explode("sketches").alias("sketch"))
    members = members.join(members.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1"), "sketch")
    members = cut_lineage(members.join(members.groupBy("id").agg(F.sum("n").alias("ties")), "id"))
    leaders = members.groupBy("sketch").agg(F.max(F.struct("ties", "id"))["id"].alias("leader"))
    members = members.join(leaders, "sketch").select("leader", "id", "size").distinct()
    members = cut_lineage(members.join(members.groupBy("leader").agg(_blocks("size").alias("blocks")), "leader")
                          .withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int")))

    # the leader goes to every block of its group
    part = F.when(F.col("id") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("part"))
    role = F.when(F.col("id") == F.col("leader"), LEADS).otherwise(COMPARES)
    links = _similar(members.select("leader", F.explode(part).alias("part"), F.lit(0).alias("other"), role.alias("role"),
                                    F.xxhash64("id").alias("class"), "id"), rows)
    classes = components(links)
    large = members.where("blocks > 1")
    if not large.isEmpty():
        classes = components(links.union(_similar(_between_blocks(large, classes), rows)))
    groups = texts.join(classes, "id", "left").select("copy", F.coalesce("class_id", "id").alias("class_id"))
    return marked.select("id", "copy").join(groups, "copy").select(F.col("id").alias(key), "class_id")
