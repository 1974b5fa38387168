"""Ranks all documents for each of many search texts by the terms they share.

No index of the documents is built.  One Aho-Corasick automaton holds all terms of
the search texts, each between two blanks so that it matches whole terms only, and
counts them while it reads the documents.  A first pass finds how many documents
hold each term, a second one scores: a match adds to every search text that has the
term.  Each task keeps only the best documents it has seen for each search text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from math import floor, log
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from orderloom.llm.words import LOWER_ASCII, NOT_ALPHANUMERIC, text_groups
from orderloom.session import cut_lineage

#: Characters of search texts in one automaton.  More search texts take more passes over the documents.
MAX_ITEM_CHARS = 2_000_000
#: Scores held at once by a task, and matches that are added to them at once.
SCORES = 1_000_000

_LAST_ID = 2**63 - 1
_BLANKS = bytes(0x20 if NOT_ALPHANUMERIC[b] else b for b in LOWER_ASCII)


class TermCounts(NamedTuple):
    """Terms of a group of texts: all terms per text, and (text, known term, times) triples ordered by text."""

    n_terms: np.ndarray
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


class TermFinder:
    """An automaton over the terms of some search texts; ``items[first[t]:first[t + 1]]`` hold term ``t``."""

    def __init__(self, texts: tuple[str, ...]):
        numbers: dict[bytes, int] = {}
        uses = sorted((numbers.setdefault(term, len(numbers)), k, n) for k, text in enumerate(texts)
                      for term, n in Counter(text.encode().translate(_BLANKS).split()).items())
        term, self.items, self.repeats = np.array(uses, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(numbers) + 1))
        self.n_terms, self.n_items = len(numbers), len(texts)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for word, number in numbers.items():
            self.automaton.add_word(f" {word.decode('latin-1')} ", number)
        if numbers:
            self.automaton.make_automaton()

    def count(self, texts: list[bytes]) -> TermCounts:
        joined = b" ".join([b"", *texts, b""]).translate(_BLANKS)
        starts = np.append(1, 1 + np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1))
        inside = np.frombuffer(joined, np.uint8) != 0x20
        begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        n_terms = np.diff(np.searchsorted(begins, starts))
        # one byte of UTF-8 is one character here, for terms and texts alike
        found = self.automaton.iter(joined.decode("latin-1")) if self.n_terms else ()
        matches = np.fromiter(found, np.dtype([("end", np.int64), ("term", np.int64)]))
        text = np.searchsorted(starts, matches["end"], side="right") - 1
        pairs, times = np.unique(text * max(1, self.n_terms) + matches["term"], return_counts=True)
        return TermCounts(n_terms, *np.divmod(pairs, max(1, self.n_terms)), times)


@lru_cache(maxsize=2)
def _finder(texts: tuple[str, ...]) -> TermFinder:
    return TermFinder(texts)


def _corpus_counts(docs: DataFrame, texts: tuple[str, ...]) -> tuple[int, int, list[int]]:
    """Documents with any term, all their terms, and for each known term the documents that hold it."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(texts)
        holding, n_docs, n_terms = np.zeros(finder.n_terms, np.int64), 0, 0
        for batch in batches:
            for group in text_groups(batch.column(1)):
                found = finder.count(group)
                holding += np.bincount(found.term, minlength=finder.n_terms)
                n_docs += np.count_nonzero(found.n_terms)
                n_terms += int(found.n_terms.sum())
        seen = np.flatnonzero(holding)
        yield pa.record_batch({"term": pa.array([None, *seen.tolist()], pa.int64()), "documents": pa.array([n_docs, *holding[seen].tolist()], pa.int64()),
                               "terms": pa.array([n_terms, *[0] * len(seen)], pa.int64())})

    rows = docs.mapInArrow(counts, "term bigint, documents bigint, terms bigint").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    found = {r.term: r for r in rows}
    total = found.get(None)
    return (total.documents, total.terms, [found[t].documents if t in found else 0 for t in range(_finder(texts).n_terms)]) if total else (0, 0, [])


def _scores(finder: TermFinder, found: TermCounts, weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of a few texts at a time for all search texts, with the number of the first text."""
    # exact: the product may exceed 64 bits in a very large corpus
    length = np.array([75 + 25 * n * n_docs // n_terms for n in found.n_terms.tolist()], np.int64)
    worth = weights[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 12 * length[found.text]))
    step = max(1, SCORES // max(1, finder.n_items))
    for start in range(0, len(found.n_terms), step):
        rows = min(step, len(found.n_terms) - start)
        scores = np.zeros(rows * finder.n_items, np.int64)
        low, high = np.searchsorted(found.text, (start, start + rows))
        uses = finder.first[found.term[low:high] + 1] - finder.first[found.term[low:high]]
        for part in np.array_split(np.arange(low, high), 1 + int(uses.sum()) // SCORES):
            first = finder.first[found.term[part]]
            n = finder.first[found.term[part] + 1] - first
            use = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            np.add.at(scores, np.repeat((found.text[part] - start) * finder.n_items, n) + finder.items[use],
                      np.repeat(worth[part], n) * finder.repeats[use])
        yield start, scores.reshape(rows, finder.n_items)


def _best_documents(texts: tuple[str, ...], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(texts)
        kept = np.empty((3, 0), np.int64)  # search text, document, score
        least = np.ones(finder.n_items, np.int64)
        for batch in batches:
            ids, row = batch.column(0).to_numpy(), 0
            for group in text_groups(batch.column(1)):
                for start, scores in _scores(finder, finder.count(group), weights, n_docs, n_terms):
                    text, item = np.nonzero(scores >= least)
                    kept = np.hstack([kept, [item, ids[row + start + text], scores[text, item]]])
                    kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
                    rank = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
                    least[kept[0, rank == top - 1]] = kept[2, rank == top - 1]
                    kept = kept[:, rank < top]
                row += len(group)
        yield pa.record_batch(dict(zip(("item", "doc_id", "score"), kept, strict=True)))

    return best


def _search(docs: DataFrame, texts: tuple[str, ...], top: int) -> DataFrame:
    """``item`` (number of the search text), ``rank``, ``doc_id`` and ``score``."""
    n_docs, n_terms, holding = _corpus_counts(docs, texts)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holding], np.int64)
    found = docs.mapInArrow(_best_documents(texts, weights, n_docs, n_terms, top), "item bigint, doc_id bigint, score bigint")
    # tasks may be many: rank within shares of the documents before all meet
    found = found.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    for keys in (["item", "share"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.drop("share")


def _blocks(items: DataFrame) -> Iterator[list]:
    """The distinct search texts in blocks that each fit one automaton, one collected at a time."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + 2 * size // MAX_ITEM_CHARS if size > MAX_ITEM_CHARS else 1
    for k in range(n):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).distinct().orderBy("item_id", "text").collect()


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``top`` best documents.

    Terms are runs of ASCII letters (in lower case), digits and characters beyond
    ASCII.  A term that few documents hold weighs more, repeats in a document add
    less and less, and long documents need more of them; a term that the item
    repeats counts as often.  Scores are whole numbers, equal ones are ordered by
    ``doc_id`` (a whole number), and documents without a common term never appear.

    Null texts and items have no terms.  Equal rows of ``items`` count once; rows
    with the same id and another text are ranked each on their own.  Each row of
    ``docs`` is a document of its own; one without an id comes last among equals.
    """
    texts = docs.select(F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(_LAST_ID)).alias("doc_id"), F.col(f"`{text}`").alias("text"))
    wanted = items.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text")).where("text is not null")
    results = []
    for block in _blocks(wanted):
        names = docs.sparkSession.createDataFrame([(k, r.item_id) for k, r in enumerate(block)],
                                                  f"item bigint, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        found = _search(texts, tuple(r.text for r in block), top).join(F.broadcast(names), "item")
        results.append(cut_lineage(found.select("item_id", "rank", F.nullif("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "score")))
    return reduce(DataFrame.unionByName, results)
