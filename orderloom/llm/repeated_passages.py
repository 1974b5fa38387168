"""Removes passages of at least thirteen words that an earlier document holds.

Documents meet at seeds: of the five-word runs inside each window of thirteen
words the one with the smallest hash is the window's seed, so two documents that
share a window also share its seed, and only about every fifth word starts one.
From a seed the match is extended to both sides by the hashes of the windows
that the seed stands for.  Each seed and each extension belongs to the first
document that holds it; what a document holds but doesn't own is a repeat, and
touching windows make up maximal repeats.

Only one row per seed is shuffled.  Equal rows of neighbouring texts are combined
before that, so a passage that a third of all documents share stays a small group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from orderloom.llm.words import WHITE_SPACE, Words, mix, split_words, text_groups, window_hashes
from orderloom.session import cut_lineage

#: Words of the shortest passage that counts as a repeat, and of the seeds inside it.
PASSAGE_WORDS = 13
SEED_WORDS = 5
#: Bytes of a window's hash that are kept; windows are only compared with others of the same 64-bit seed.
EXTENSION_BYTES = 5

_LAST_ID = 2**63 - 1
_REPEATS = "array<struct<first_word:bigint,end_word:bigint>>"


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per window: first word, text, hash, its seed's hash, and whether the window before has another seed."""
    n = max(0, len(words.hashes) - PASSAGE_WORDS + 1)
    seeds = window_hashes(words.hashes, SEED_WORDS)
    best, at = seeds[:n].copy(), np.arange(n)
    for k in range(1, PASSAGE_WORDS - SEED_WORDS + 1):
        lower = seeds[k:k + n] < best
        best[lower] = seeds[k:k + n][lower]
        at[lower] = np.flatnonzero(lower) + k
    text = words.text_of
    first = np.flatnonzero(text[:n] == text[PASSAGE_WORDS - 1:]) if n else np.arange(0)
    at = at[first]
    opens = np.ones(len(first), bool)
    opens[1:] = at[1:] != at[:-1]
    return first, text[first], window_hashes(words.hashes, PASSAGE_WORDS)[first], best[first], opens


def _seed_rows(ids: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    """The seeds of a group of texts, each with its run of windows and the smallest id of a text that holds both."""
    _, text, hashes, seeds, opens = _windows(split_words(texts, WHITE_SPACE))
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(hashes))
    # the first and last window cover all words of a run, so they tell runs of equal length apart
    runs = mix(hashes[starts] + (ends - starts).astype(np.uint64)) + hashes[ends - 1] if len(starts) else hashes
    owners = ids[text[starts]]
    order = np.lexsort((owners, runs))
    keep = order[np.append(True, runs[order][1:] != runs[order][:-1])] if len(order) else order
    lengths = ends[keep] - starts[keep]
    offsets = np.append(0, np.cumsum(lengths))
    places = np.repeat(starts[keep] - offsets[:-1], lengths) + np.arange(offsets[-1])
    data = hashes[places].astype(">u8").view(np.uint8).reshape(-1, 8)[:, :EXTENSION_BYTES].tobytes()
    windows = pa.Array.from_buffers(pa.binary(), len(keep), [
        None, pa.py_buffer((offsets * EXTENSION_BYTES).astype(np.int32)), pa.py_buffer(data)])
    return pa.record_batch({"seed": seeds[starts[keep]].view(np.int64), "windows": windows, "owner": owners[keep]})


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, row = batch.column(0).to_numpy(), 0
        for texts in text_groups(batch.column(1)):
            yield _seed_rows(ids[row:row + len(texts)], texts)
            row += len(texts)


def _owned_passages(keyed: DataFrame) -> DataFrame:
    """``owner`` and the array ``owned``: seeds and extensions that no earlier document holds.

    A seed whose windows are the same wherever it occurs is owned as a whole;
    the windows around any other seed are owned one by one.
    """
    runs = (keyed.mapInArrow(_seeds, "seed bigint, windows binary, owner bigint").repartition("seed")
            .groupBy("seed", "windows").agg(F.min("owner").alias("owner")))
    several = F.count(F.lit(1)).over(Window.partitionBy("seed")) > 1
    each = F.transform(F.sequence(F.lit(1), F.octet_length("windows"), F.lit(EXTENSION_BYTES)),
                       lambda at: F.conv(F.hex(F.substring("windows", at, EXTENSION_BYTES)), 16, 10).cast("bigint"))
    return (runs.withColumn("several", several)
            .select("seed", "owner", F.explode(F.when(F.col("several"), each).otherwise(F.array(F.lit(0).cast("bigint")))).alias("window"))
            .groupBy("seed", "window").agg(F.min("owner").alias("owner"))
            .groupBy("owner").agg(F.collect_list(F.col("seed").bitwiseXOR(F.col("window"))).alias("owned")))


def _keys_of_texts(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(keys ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _split_off(texts: list[bytes], owned: list[np.ndarray]) -> Iterator[dict]:
    """Word count, repeats and remaining text of each text, given what it owns."""
    words = split_words(texts, WHITE_SPACE)
    first, text, hashes, seeds, _ = _windows(words)
    known = _keys_of_texts(np.concatenate(owned).view(np.uint64), np.repeat(np.arange(len(owned)), [len(x) for x in owned]))
    extended = seeds ^ (hashes >> np.uint64(64 - 8 * EXTENSION_BYTES))
    repeated = first[~(np.isin(_keys_of_texts(seeds, text), known) | np.isin(_keys_of_texts(extended, text), known))]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + PASSAGE_WORDS, -1)
    removed = np.cumsum(change[:-1]) > 0
    for k, value in enumerate(texts):
        gone = removed[words.first[k]:words.first[k + 1]]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
        left = value.split() if not len(edges) else compress(value.split(), ~gone)
        yield {"n_words": len(gone), "n_removed": int(gone.sum()), "kept_text": b" ".join(left).decode(),
               "repeats": [{"first_word": int(a), "end_word": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]}


def _split_texts(texts: pa.Array, owned: pa.Array) -> pa.Array:
    rows: list[dict] = []
    for group in text_groups(texts):
        mine = owned.slice(len(rows), len(group))
        rows += _split_off(group, [np.empty(0, np.int64) if x.as_py() is None else x.values.to_numpy() for x in mine])
    return pa.array(rows, pa.struct([
        ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
        ("repeats", pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])))]))


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed``, ``repeats`` and ``kept_text``.

    Words are separated by white space.  A word is removed if it lies in thirteen
    consecutive words that also stand, in this order, in a document with a smaller
    ``doc_id`` (a whole number).  ``repeats`` lists the removed stretches by word
    positions; ``kept_text`` holds the other words, one blank between them.

    All rows and other columns stay; given columns of these four names are
    replaced.  A null text has no words.  Rows with the same id, and all rows
    without one, don't count as earlier than each other; a null id comes last.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    keyed = docs.select(row.alias("row")).withColumn("key", F.coalesce(F.col("row")[doc_id].cast("bigint"), F.lit(_LAST_ID)))
    owned = cut_lineage(_owned_passages(keyed.select("key", F.col("row")[text].alias("text"))))
    split = F.arrow_udf(_split_texts, f"struct<n_words:bigint,n_removed:bigint,kept_text:string,repeats:{_REPEATS}>")
    found = keyed.join(owned, keyed.key == owned.owner, "left").select("row", split(F.col("row")[text], F.col("owned")).alias("found"))
    results = ("n_words", "n_removed", "repeats", "kept_text")
    return found.select(*(_column("row", c) for c in docs.columns if c not in results), *(_column("found", c) for c in results))


def _column(of: str, name: str) -> Column:
    return F.col(of)[name].alias(name)
