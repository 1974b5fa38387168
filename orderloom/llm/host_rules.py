"""Quality rules for documents, tightened on hosts whose documents often fail.

Every document is measured against rules on its length, repetition, symbols and
repeated lines.  Failures are counted per host, and each host's failure rate is
shrunk towards the rate of all hosts with a beta prior fitted to the hosts
themselves, so that a host with few documents isn't judged by chance.  The higher
a host's shrunk rate lies above that of all, the lower are the limits for its
documents, down to half.  A clean document on a poor host stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderloom.functions.broadcast import bounded_broadcast
from orderloom.llm.words import WHITE_SPACE, byte_set, split_words, text_groups, window_hashes
from orderloom.session import cut_lineage

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
#: Symbols per word, repeated lines per line, words equal to the word before them and letters of a mean word
#: that a document may have.
MAX_SYMBOLS_PER_WORD = 0.25
MAX_REPEATED_LINES = 0.6
MAX_STUTTERS_PER_WORD = 0.25
MAX_MEAN_WORD_CHARS = 12.0

MEASURES = pa.struct([(name, pa.int64()) for name in
                      ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters")])
_SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))


def _repeated_words(words) -> np.ndarray:
    """Per text, the words that lie in a window occurring more than once in that text."""
    counts, text_of = words.counts, words.text_of
    windows = window_hashes(words.hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(text_of[:len(windows)] == text_of[REPEAT_WINDOW - 1:]) if len(windows) else np.zeros(0, int)
    keys = windows[inside] ^ (text_of[inside].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(ordered), bool)
    twice[1:] |= same
    twice[:-1] |= same
    starts = inside[order[twice]]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + REPEAT_WINDOW, -1)
    return np.bincount(text_of, np.cumsum(cover)[:-1] > 0, len(counts)).astype(np.int64)


def _stutters(words) -> np.ndarray:
    """Per text, the words that equal the word before them."""
    text_of = words.text_of
    same = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    return np.bincount(text_of[1:][same], minlength=len(words.counts))


def _measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = split_words(texts, WHITE_SPACE)
    letters = np.concatenate([[0], np.cumsum(~WHITE_SPACE[words.data] & ((words.data & 0xC0) != 0x80))])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    n_lines = np.array([len(x) for x in lines], np.int64)
    return {"n_words": words.counts, "word_chars": np.diff(letters[words.text_starts]),
            "n_symbols": np.diff(symbols[words.text_starts]), "n_lines": n_lines,
            "n_dup_lines": n_lines - np.array([len(set(x)) for x in lines], np.int64),
            "n_repeat_words": _repeated_words(words), "n_stutters": _stutters(words)}


def measure_texts(texts: pa.Array) -> pa.Array:
    """The measures of each text as a struct; a null text counts as empty."""
    parts = [pa.array([], MEASURES)]
    for group in text_groups(texts):
        found = _measure(group)
        parts.append(pa.StructArray.from_arrays([pa.array(found[f.name], pa.int64()) for f in MEASURES], fields=list(MEASURES)))
    return pa.concat_arrays(parts)


def _over(measures: str, strictness: Column | float):
    """Whether a document exceeds a limit of the rules beyond length and repetition; limits are divided by ``strictness``."""
    m = F.col(measures)
    return ((m.n_symbols * strictness > m.n_words * MAX_SYMBOLS_PER_WORD)
            | (m.n_stutters * strictness > m.n_words * MAX_STUTTERS_PER_WORD)
            | (m.n_dup_lines * strictness > m.n_lines * MAX_REPEATED_LINES)
            | (m.word_chars > m.n_words * MAX_MEAN_WORD_CHARS))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality_measures`` and the flag ``base_failed`` (too short or repetitive)."""
    m = F.col("quality_measures")
    measure = F.arrow_udf(measure_texts, "struct<" + ",".join(f"{f.name}:bigint" for f in MEASURES) + ">")
    return (docs.withColumn("quality_measures", measure(F.col(text)))
            .withColumn("base_failed", (m.n_words < MIN_WORDS)
                        | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)))


def host_verdicts(rated: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, shrunk failure rate and strictness.

    Strictness grows from 1, for a host that fails no more often than the whole
    corpus does, to 2, for one whose every document fails.

    The beta prior comes from the rate over all documents and the variance
    between hosts that chance doesn't explain (method of moments, hosts weighted
    by their documents).  Where hosts don't differ, the prior counts for as many
    documents as an average host has.
    """
    failed = F.col("base_failed") | _over("quality_measures", 1.0)
    hosts = cut_lineage(rated.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                        .agg(F.count("*").alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed")))
    s = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"),
                  F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares")).first()
    size = s["docs"] / s["hosts"] if s["docs"] else 1.0
    mean = min(max(s["failed"] / s["docs"], 1e-3), 1 - 1e-3) if s["docs"] else 0.5
    between = s["squares"] / s["docs"] - mean ** 2 - mean * (1 - mean) / size if s["docs"] else 0.0
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), size) if between > 0 else size
    return (hosts.withColumn("failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))
            .withColumn("strictness", 1 + F.greatest(F.lit(0.0), F.col("failure_rate") - mean) / (1 - mean)))


def apply_host_rules(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with ``quality_measures``, ``base_failed``, ``host_failure_rate`` and ``kept``.

    All rows and columns stay; columns of these names are replaced.  A null or
    empty text has no words and isn't kept.  Documents without a host are
    judged by the plain rules.  The host table is counted before it is
    broadcast; texts are never shuffled.
    """
    rated = measured(docs.drop("quality_measures", "base_failed", "host_failure_rate", "kept"), text)
    hosts = host_verdicts(rated, host).select(
        F.col("host").alias("_host"), F.col("failure_rate").alias("host_failure_rate"), F.col("strictness").alias("_strictness"))
    judged = rated.join(bounded_broadcast(hosts), F.col(host) == F.col("_host"), "left")
    over = _over("quality_measures", F.coalesce("_strictness", F.lit(1.0)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~over).drop("_host", "_strictness")
