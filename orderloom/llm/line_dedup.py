"""Removes lines that repeat an earlier line of the corpus, word for word or nearly.

Lines are sets of words; two match if their Jaccard similarity is at least
``MIN_SIMILARITY``.  Short lines follow the same rule, which for fewer than four
different words asks for equal sets.  Lines without any word, such as blank ones
and rulers, are not compared.

Lines with equal sets are put together first.  The others are found by an exact
set-similarity join: words are ordered from rare to frequent, and lines that match
must share one of the first few words in that order, have about the same size, and
share it early enough.  A 128-bit summary of each set then shows most of the other
pairs to differ in too many words.  Lines in a pair that passes these filters go in
full to the words at which they may match, and are compared there.

Every match between different lines is found and counted, also those of a line
that has an earlier match already.  Pairs are never stored, only what each line
adds up to, so many variants of one line take no more room than other lines.  The
first words of all lines are dealt out in several rounds, so that only a part of
them is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from orderloom.functions.broadcast import bounded_broadcast
from orderloom.llm.batches import equal_rows
from orderloom.llm.words import LOWER_ASCII, NOT_ALPHANUMERIC, mix, split_words, text_groups
from orderloom.session import cut_lineage, discard_staged

MIN_SIMILARITY = 0.8
#: The fewest words of a line that can match one with other words: with one word more, that is similar enough.
MIN_NEAR_WORDS = next(n for n in range(1, 1000) if n >= MIN_SIMILARITY * (n + 1) - 1e-9)
#: Word frequencies are counted in so many classes of words; any order gives the same matches.
FREQUENCY_CLASSES = 1 << 16
#: Pairs of lines whose sizes, places and summaries are compared in one step; bounds a task's memory.
PAIRS_AT_ONCE = 1 << 18
#: First words of lines that one task compares at a time, about.
BUCKET_ROWS = 250_000
#: First words are shuffled and compared in so many rounds.
ROUNDS = 3
#: A word that more lines may have is compared in blocks of about so many lines, each pair of blocks on its own.
BLOCK_LINES = 1 << 18
#: The same for lines that are compared in full.
FULL_BLOCK_LINES = 1 << 14
#: Words that are looked up in one step when lines are compared in full; bounds a task's memory.
WORDS_AT_ONCE = 1 << 22
#: Lines of several words go into one step until there are so many, as most words have only a few lines.
LINES_AT_ONCE = 64


class Lines(NamedTuple):
    """Lines of a group of texts as sets of 32-bit word hashes; the words of line ``i`` are ``first[i]:first[i + 1]``.

    ``key`` is made from 64-bit hashes, as lines of one word are told apart by nothing else.
    """

    text: np.ndarray
    line: np.ndarray
    key: np.ndarray
    first: np.ndarray
    words: np.ndarray


def line_sets(texts: list[bytes], ranks: np.ndarray | None = None) -> Lines:
    """The lines that have words, their words in ascending order of rank."""
    found = split_words([t.translate(LOWER_ASCII) for t in texts], NOT_ALPHANUMERIC)
    breaks = np.flatnonzero(found.data == 0x0A)
    borders = np.union1d(found.text_starts, breaks)
    line_of = np.searchsorted(borders, found.starts, "right") - 1
    pairs = (line_of.astype(np.uint64) << np.uint64(32)) | (found.hashes >> np.uint64(32))
    order = np.argsort(pairs)
    pairs = pairs[order]
    new = np.diff(pairs, prepend=~pairs[:1]) != 0
    pairs, hashes = pairs[new], found.hashes[order[new]]
    owner, words = (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)
    sizes = np.bincount(owner, minlength=len(borders))
    lines = np.flatnonzero(sizes)
    first = np.concatenate([[0], np.cumsum(sizes[lines])])
    if not len(lines):
        none = np.zeros(0, np.int64)
        return Lines(none, none, none, first, words.view(np.int32))
    keys = mix(np.add.reduceat(mix(hashes + np.uint64(1)), first[:-1]) + sizes[lines].astype(np.uint64))
    if ranks is not None:
        words = words[np.lexsort((words, ranks[words % FREQUENCY_CLASSES], owner))]
    at = borders[lines]
    text = np.searchsorted(found.text_starts, at, "right") - 1
    number = np.searchsorted(breaks, at, "right") - np.searchsorted(breaks, found.text_starts[text], "left")
    return Lines(text, number, keys.view(np.int64), first, words.view(np.int32))


def _map_texts(docs: DataFrame, schema: T.StructType | str, rows) -> DataFrame:
    """Apply ``rows(texts, other column)`` to groups of texts; it returns arrays for the columns of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_groups(batch.column("text")):
                arrays = rows(texts, batch.column(0).slice(start, len(texts)))
                start += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays.values()], list(arrays))

    return docs.mapInArrow(run, schema)


def _word_counts(docs: DataFrame) -> np.ndarray:
    """For each class of words, the number of times that a line holds one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_CLASSES, np.int64)
        for batch in batches:
            for texts in text_groups(batch.column("text")):
                total += np.bincount(line_sets(texts).words.view(np.uint32) % FREQUENCY_CLASSES, minlength=FREQUENCY_CLASSES)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["class", "n"])

    counts = np.zeros(FREQUENCY_CLASSES, np.int64)
    for row in docs.mapInArrow(count, "class bigint, n bigint").groupBy("class").agg(F.sum("n").alias("n")).collect():
        counts[row["class"]] = row["n"]
    return counts


def _line_table(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """(id, line, key, words) for each line; the words once per set of words in a group of texts, if it may match another set.

    Words are in ascending order of their class's count.
    """
    ranks = np.empty(FREQUENCY_CLASSES, np.uint16)
    ranks[np.argsort(counts, kind="stable")] = np.arange(FREQUENCY_CLASSES)

    def rows(texts: list[bytes], ids: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        lines = line_sets(texts, ranks)
        long = np.flatnonzero(np.diff(lines.first) >= MIN_NEAR_WORDS)
        spare = np.ones(len(lines.key), bool)
        spare[long[np.unique(lines.key[long], return_index=True)[1]]] = False
        words = pa.ListArray.from_arrays(pa.array(lines.first, pa.int32()), pa.array(lines.words))
        return {"id": ids.take(pa.array(lines.text)), "line": lines.line, "key": lines.key,
                "words": words.take(pa.array(np.arange(len(spare)), mask=spare))}

    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL("line bigint, key bigint, words array<int>")])
    return _map_texts(docs, schema, rows)


def _first_words(keys: np.ndarray, first: np.ndarray, words: np.ndarray, blocks: np.ndarray) -> dict[str, np.ndarray]:
    """The first words of each line, one of which every match of it has among its own.

    ``group`` stands for the word, or for two blocks of lines of a word whose class has several ``blocks``.
    ``place`` is the number of words before it.
    Bit ``k`` of ``odd_a`` and ``odd_b`` tells whether the line has an odd number of words that fall on ``k``.
    """
    size = np.diff(first)
    n = size - np.ceil(MIN_SIMILARITY * size - 1e-9).astype(np.int64) + 1
    line = np.repeat(np.arange(len(size)), n)
    place = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
    group = words[first[line] + place].view(np.uint32)
    parts = blocks[group % FREQUENCY_CLASSES]
    if (parts > 1).any():
        # each line goes to all pairs of blocks that its own block is in
        copies = np.repeat(np.arange(len(line)), parts)
        other = (np.arange(len(copies)) - np.repeat(np.cumsum(parts) - parts, parts)).astype(np.uint64)
        line, place, group, parts = line[copies], place[copies], group[copies], parts[copies]
        own = keys[line].view(np.uint64) % parts.astype(np.uint64)
        pair = mix((np.minimum(own, other) << np.uint64(32)) | np.maximum(own, other)).astype(np.uint32)
        group = np.where(parts > 1, group ^ pair, group)
    spread = mix(words.view(np.uint32).astype(np.uint64) + np.uint64(1))
    bit, half = np.uint64(1) << (spread & np.uint64(63)), (spread & np.uint64(64)) > 0
    odd_a, odd_b = (np.bitwise_xor.reduceat(np.where(half == side, bit, np.uint64(0)), first[:-1]).view(np.int64) for side in (False, True))
    return {"group": group.view(np.int32), "key": keys[line], "size": size[line].astype(np.int32), "place": place.astype(np.int32),
            "odd_a": odd_a[line], "odd_b": odd_b[line]}


def _dealt_words(blocks: np.ndarray, buckets: int, rounds: int, turn: int):
    """Deals the first words of lines out to buckets, one row per bucket and batch of lines; every round has its own buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("words")
            first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            rows = _first_words(batch.column("key").to_numpy(), first, lists.flatten().to_numpy(), blocks)
            bucket = rows["group"].view(np.uint32) % np.uint32(buckets * rounds)
            order = np.flatnonzero(bucket % rounds == turn)
            order = order[np.argsort(bucket[order], kind="stable")]
            found, starts = np.unique(bucket[order], return_index=True)
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array((found // rounds).astype(np.int32)),
                                              *(pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in rows.values())],
                                             ["bucket", *rows])

    return run


def _pairs_in_bucket(rows: dict[str, np.ndarray]) -> Iterator[dict[str, np.ndarray]]:
    """Keys of all lines that share a group and may match, and the places of the word that they share; the smaller key comes first."""
    order = np.lexsort((rows["key"], rows["size"], rows["group"]))
    rows = {name: values[order] for name, values in rows.items()}
    new = np.append(True, (np.diff(rows["key"]) != 0) | (np.diff(rows["group"]) != 0))
    group, key, size, place, odd_a, odd_b = (values[new] for values in rows.values())
    odd_a, odd_b = odd_a.view(np.uint64), odd_b.view(np.uint64)
    # the size up to which another line may match if this is the first word that they share
    most = np.floor((size - place) * (1 + MIN_SIMILARITY) / MIN_SIMILARITY - size + 1e-6).astype(np.int32)
    # within a group, lines stand by size, so those that another one may match stand together behind it
    at = group.astype(np.int64) << 32
    n = np.maximum(np.searchsorted(at + size, at + most, "right") - np.arange(len(at)) - 1, 0)
    totals = np.cumsum(n)
    for part in np.split(np.arange(len(at)), np.searchsorted(totals, np.arange(PAIRS_AT_ONCE, totals[-1], PAIRS_AT_ONCE))):
        x = np.repeat(part, n[part])
        y = np.arange(len(x)) + np.repeat(part + 1 - np.cumsum(n[part]) + n[part], n[part])
        ok = size[x] <= most[y]
        x, y = x[ok], y[ok]
        differ = np.bitwise_count(odd_a[x] ^ odd_a[y]).astype(np.int64) + np.bitwise_count(odd_b[x] ^ odd_b[y])
        ok = differ <= (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) * (size[x] + size[y]) + 1e-6
        x, y = x[ok], y[ok]
        x, y = np.where(key[x] < key[y], x, y), np.where(key[x] < key[y], y, x)
        yield {"x": key[x], "y": key[y], "x_place": place[x], "y_place": place[y]}


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of keys from rows of ``_dealt_words``, which come sorted by bucket."""
    for bucket in equal_rows(batches, "bucket"):
        rows = {name: np.concatenate([part.flatten().to_numpy() for part in bucket.column(name).chunks]) for name in bucket.column_names[1:]}
        for pairs in _pairs_in_bucket(rows):
            yield pa.RecordBatch.from_pydict(pairs)


def _likely_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, place) once for each line and word of it at which it is in a likely pair."""
    found = pa.table({"key": pa.array([], pa.int64()), "place": pa.array([], pa.int32())})
    for pairs in _likely_pairs(batches):
        ends = [pa.table({"key": pairs[end], "place": pairs[f"{end}_place"]}) for end in ("x", "y")]
        found = pa.concat_tables([found, *ends]).group_by(["key", "place"], use_threads=False).aggregate([])
    yield from found.to_batches()


def _likely_matches(sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """(key, places) of all sets of words (key, words) that may match another: the places of words that they may have in common."""
    buckets = 1 + int(counts.sum() * (1 - MIN_SIMILARITY)) // BUCKET_ROWS // ROUNDS
    blocks = 1 + counts // BLOCK_LINES
    schema = "bucket int, group array<int>, key array<bigint>, size array<int>, place array<int>, odd_a array<bigint>, odd_b array<bigint>"
    found = []
    for turn in range(ROUNDS):
        dealt = sets.mapInArrow(_dealt_words(blocks, buckets, ROUNDS, turn), schema)
        found.append(cut_lineage(dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket")
                                 .mapInArrow(_likely_lines, "key bigint, place int")))
    likely = cut_lineage(reduce(DataFrame.unionByName, found).groupBy("key").agg(F.collect_set("place").alias("places")))
    discard_staged(*found)
    return likely


def _matches_at_words(lines: pa.Table) -> dict[str, np.ndarray]:
    """For lines that stand by a word that they have in common, the number of similar ones and the least ``number`` among these.

    Lines that also share an earlier word are left to that one, so each match counts once.
    """
    word, low, high, block, number, place = (lines.column(name).to_numpy() for name in ("word", "low", "high", "block", "number", "place"))
    lists = lines.column("words").combine_chunks()
    size = lists.value_lengths().to_numpy()
    first = np.cumsum(size) - size
    vocabulary, words = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    line = np.repeat(np.arange(len(size)), size)
    early = words[np.arange(len(words)) - first[line] <= place[line]]
    early_first = np.cumsum(place + 1) - place - 1
    group = np.cumsum((np.diff([word, low, high], prepend=0) != 0).any(axis=0))
    # two blocks are compared with each other only, as each is compared with itself elsewhere
    apart = np.where(low == high, number, block)
    n, least = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    step = max(1, WORDS_AT_ONCE // len(words))
    for start in range(0, len(size), step):
        part = slice(start, start + step)
        own = slice(*np.searchsorted(line, [start, start + step]))
        has = np.zeros((len(vocabulary), len(size[part])), np.int32)
        has[words[own], line[own] - start] = 1
        common = np.add.reduceat(has[words], first)
        similar = common >= MIN_SIMILARITY * (size[:, None] + size[part] - common) - 1e-9
        similar &= (np.add.reduceat(has[early], early_first) == 1) & (apart[:, None] != apart[part]) & (group[:, None] == group[part])
        n[part] = similar.sum(axis=0)
        least[part] = np.where(similar, number[:, None], np.iinfo(np.int64).max).min(axis=0)
    return {"number": number[n > 0], "least": least[n > 0], "n": n[n > 0]}


def _matches_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_matches_at_words`` for lines that come sorted by word and pair of blocks."""
    groups = equal_rows(batches, "word", "low", "high", rows=LINES_AT_ONCE)
    while found := [_matches_at_words(lines) for lines in islice(groups, 100)]:
        yield pa.RecordBatch.from_pydict({name: np.concatenate([rows[name] for rows in found]) for name in found[0]})


def _near_matches(lines: DataFrame) -> DataFrame:
    """(number, least, n) for lines (number, places, words) that are similar to others: the least number among these, and how many they are."""
    at_words = lines.select("number", "words", F.explode("places").alias("place")).withColumn("word", F.col("words")[F.col("place")])
    large = at_words.groupBy("word").agg(F.ceil(F.count("*") / FULL_BLOCK_LINES).cast("int").alias("blocks")).where("blocks > 1")
    # each line goes to all pairs of blocks that its own block is in
    dealt = (at_words.join(F.broadcast(large), "word", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", (F.col("number") % F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("word", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "number", "place", "words"))
    group = ["word", "low", "high"]
    return (dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(_matches_of_lines, "number bigint, least bigint, n bigint")
            .groupBy("number").agg(F.min("least").alias("least"), F.sum("n").alias("n")))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, line, of_doc, of_line, n_similar) for every line that matches an earlier one.

    ``of_doc`` and ``of_line`` tell where the first line stands that it matches.  ``n_similar``
    counts the different lines of the corpus that it matches, earlier and later ones, without
    those of the same words.  Lines are numbered from 0 and ordered by document key, then number.
    ``key`` must be unique and not null.  Null and empty texts have no lines to compare.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    counts = _word_counts(docs)
    table = cut_lineage(_line_table(docs, counts))
    sets = table.where("words is not null").select("key", "words")
    likely = _likely_matches(sets, counts)
    lines = cut_lineage(table.select("id", "line", "key"))
    firsts = cut_lineage(lines.groupBy("key").agg(F.min(F.struct("id", "line")).alias("at")))
    # numbers in the order of first places, so that the least number of a match tells where the first one stands
    numbered = cut_lineage(likely.join(firsts, "key").orderBy("at").withColumn("number", F.monotonically_increasing_id()))
    compared = cut_lineage(sets.join(bounded_broadcast(likely.select("key"), 1_000_000), "key", "left_semi").dropDuplicates(["key"])
                           .join(numbered.select("key", "number", "places"), "key").select("number", "places", "words"))
    discard_staged(table, likely)
    matches = cut_lineage(_near_matches(compared))
    discard_staged(compared)
    near = (matches.join(numbered.select("number", "key"), "number")
            .join(numbered.select(F.col("number").alias("least"), F.col("at").alias("similar")), "least")
            .select("key", "similar", F.col("n").alias("n_similar")))
    origin = firsts.join(near, "key", "left").select("key", F.least("at", "similar").alias("of"), F.coalesce("n_similar", F.lit(0)).alias("n_similar"))
    own = F.struct("id", "line")
    return lines.join(origin, "key").where(F.col("of") != own).select(
        F.col("id").alias(key), "line", F.col("of.id").alias("of_doc"), F.col("of.line").alias("of_line"), "n_similar")


def remove_lines(docs: DataFrame, lines: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the given lines (``key``, line) in their texts; all rows and columns stay."""
    # the stretches between removed lines are taken over whole, which takes one step per removed line
    gone = lines.groupBy(F.col(key).alias("_key")).agg(F.array_sort(F.collect_set(F.col("line").cast("int"))).alias("_gone"))

    def rest(lines: Column) -> Column:
        before, after = F.concat(F.array(F.lit(-1)), "_gone"), F.concat("_gone", F.array(F.size(lines)))
        kept = F.transform(F.arrays_zip(before.alias("a"), after.alias("b")), lambda x: F.slice(lines, x["a"] + 2, x["b"] - x["a"] - 1))
        return F.array_join(F.flatten(kept), "\n")

    # the argument of a lambda is split once, an expression inside it once per stretch
    kept = F.transform(F.array(F.split(text, "\n")), rest)[0]
    return (docs.join(gone, F.col(key) == F.col("_key"), "left")
            .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept)).select(*(f"`{c}`" for c in docs.columns)))
