"""Finds passages of benchmark items in documents.

Items and documents are compared by their words: ASCII letters in lower case,
digits and everything beyond ASCII; all else separates words.  Every run of ten
consecutive item words (or the whole of a shorter item) goes into one
Aho-Corasick automaton over word numbers, which reads each document once and
reports all runs in it.  Findings carry word positions and the characters of
the original text that they cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderloom.llm.words import LOWER_ASCII, NOT_ALPHANUMERIC
from orderloom.session import cut_lineage

WINDOW = 10
#: Characters of item texts in one automaton (some 100 bytes of memory each).  More items take more passes.
MAX_ITEM_CHARS = 2_000_000

_BLANKS = bytes(0x20 if NOT_ALPHANUMERIC[b] else b for b in LOWER_ASCII)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FINDINGS = ("array<struct<item_id:string,first_word:bigint,end_word:bigint,first_char:bigint,end_char:bigint>>")


def item_words(text: bytes) -> list[bytes]:
    return text.translate(_BLANKS).split()


class _Matcher:
    """An automaton over the windows of some items."""

    def __init__(self, items: tuple[tuple[str | None, str], ...]):
        self.items = [item for item, _ in items]
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        for k, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in item_words(text.encode())]
            for start in range(max(1, len(words) - WINDOW + 1)) if words else ():
                windows.setdefault(tuple(words[start:start + WINDOW]), set()).add(k)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, owners in windows.items():
            self.automaton.add_word(window, (len(window), sorted(owners)))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def find(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(item, first word, end word) of the stretches that an item's windows cover."""
        if self.empty or not words:
            return []
        numbers = self.numbers
        covered: dict[int, list[list[int]]] = {}
        for last, (length, owners) in self.automaton.iter(tuple([numbers.get(w, 0) for w in words])):
            for k in owners:
                stretches = covered.setdefault(k, [])
                first = last - length + 1
                if stretches and first <= stretches[-1][1]:
                    stretches[-1][1] = last + 1
                else:
                    stretches.append([first, last + 1])
        return [(k, first, end) for k, stretches in covered.items() for first, end in stretches]


@lru_cache(maxsize=2)
def _matcher(items: tuple[tuple[str | None, str], ...]) -> _Matcher:
    return _Matcher(items)


def find_items(texts: pa.Array, items: tuple[tuple[str | None, str], ...]) -> list[dict]:
    """Word count and findings of each text; null has no words."""
    matcher, rows = _matcher(items), []
    for value in texts:
        text = value.as_py() or ""
        words = item_words(text.encode())
        found = matcher.find(words)
        spans = [m.span() for m in _WORD.finditer(text)] if found else []
        rows.append({"n_words": len(words), "findings": [
            {"item_id": matcher.items[k], "first_word": first, "end_word": end,
             "first_char": spans[first][0], "end_char": spans[end - 1][1]} for k, first, end in found]})
    return rows


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[tuple[str | None, str], ...]]:
    """The items in blocks that each fit one automaton, one collected at a time; at least one block."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + 2 * size // MAX_ITEM_CHARS if size > MAX_ITEM_CHARS else 1
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield tuple(sorted(((r.item, r.text) for r in part.distinct().collect()), key=str))


def _search(items: tuple[tuple[str | None, str], ...]):
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(find_items(texts, items), _ARROW)

    return F.arrow_udf(search, f"struct<n_words:bigint,findings:{FINDINGS}>")


def with_findings(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``findings``, ``n_hit`` and ``found_items``.

    ``findings`` lists, per item and stretch of text that its windows cover,
    the word positions and the characters ``first_char`` up to ``end_char`` of
    the original.  ``n_hit`` counts the words inside any of them;
    ``found_items`` holds the ids of the items as sorted, distinct strings (an
    item without an id is found but not listed).  All rows and other columns
    stay.  Null or empty texts and items find nothing.
    """
    out = docs.drop("n_words", "findings", "n_hit", "found_items")
    searches = []
    for k, items in enumerate(_blocks(benchmark, item, item_text)):
        if searches:  # finish one block before the next, so that workers and plan hold one automaton at a time
            out = cut_lineage(out)
        out = out.withColumn(f"_search_{k}", _search(items)(F.col(text)))
        searches.append(f"_search_{k}")
    hit = F.aggregate(
        F.array_sort(F.transform("findings", lambda x: F.struct(x.first_word.alias("first"), x.end_word.alias("end")))),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, x: F.struct(F.greatest(acc["end"], x["end"]).alias("end"),
                                (acc["n"] + F.greatest(F.lit(0).cast("long"), x["end"] - F.greatest(acc["end"], x["first"]))).alias("n")))
    return (out.withColumn("n_words", F.col(searches[0]).n_words)
            .withColumn("findings", F.concat(*(F.col(s).findings for s in searches)))
            .withColumn("n_hit", hit["n"])
            .withColumn("found_items", F.array_sort(F.array_distinct(F.array_compact(F.transform("findings", lambda x: x.item_id)))))
            .drop(*searches))


_ARROW = pa.struct([("n_words", pa.int64()), ("findings", pa.list_(pa.struct(
    [("item_id", pa.string()), *((name, pa.int64()) for name in ("first_word", "end_word", "first_char", "end_char"))])))])
