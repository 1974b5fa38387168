"""Packs tokenised documents into training sequences with little padding.

Pieces are placed one after the other by the sum-of-squares rule: of all open
sequences that can take a piece, and a new one, choose what makes the sum of
squared counts of open sequences per remaining gap smallest.  That keeps gaps of
every size at hand.  The few sequences that are still part-filled at the end
are emptied and packed once more, each piece into the smallest gap that takes
it.  Pieces are dealt by key over partitions that each pack their own sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from orderloom.llm.word_tokens import ID_BYTES, TokenIds, word_encoder
from orderloom.llm.words import text_groups

SEQUENCE_LENGTH = 2048
#: Token that ends each document.
END_ID = 0
#: Documents and bytes of text whose pieces one partition packs and holds in memory.
DOCUMENTS_PER_PARTITION = 40_000
BYTES_PER_PARTITION = 64_000_000


def cut_ids(tokens: TokenIds, size: int) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Texts as pieces of ``size`` tokens, the last one possibly shorter: each piece's text and its columns.

    ``END_ID`` is put after each text.
    """
    ids = np.insert(tokens.ids, tokens.first[1:], END_ID).astype("<u4", copy=False)
    lengths = np.diff(tokens.first) + 1
    pieces = -(-lengths // size)
    text = np.repeat(np.arange(len(pieces)), pieces)
    piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.minimum(size, lengths[text] - piece * size)
    offsets = np.append(0, np.cumsum(length * ID_BYTES)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
    return text, {"piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * size), "length": pa.array(length), "ids": packed}


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", size: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document: its other columns, ``piece``, ``start``, ``length`` and ``ids``.

    A document is its tokens and then ``END_ID``; only documents of more than
    ``size`` tokens are cut.  ``ids`` holds little-endian unsigned 32-bit
    numbers.  A null text counts as empty and gives a piece of one token.
    Repeated rows give pieces each; given columns of the four names are replaced.
    """
    added = "piece int, start bigint, length bigint, ids binary"
    rest = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in {text, "piece", "start", "length", "ids"}))

    names = rest.columns

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            row = 0
            for group in text_groups(batch.column(0)):
                owner, columns = cut_ids(encoder.encode(group), size)
                others = [batch.column(k).take(pa.array(owner + row)) for k in range(1, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([*others, *columns.values()], [*names, *columns])
                row += len(group)

    schema = T.StructType([*rest.schema.fields, *T.StructType.fromDDL(added).fields])
    return docs.select(F.col(f"`{text}`"), *(F.col(f"`{c}`") for c in names)).mapInArrow(pieces, schema)


def packing_partitions(docs: DataFrame, text: str = "text") -> int:
    """Partitions for packing the pieces of ``docs``, by a scan that encodes nothing."""
    total = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes")).first()
    return 1 + max(total["rows"] // DOCUMENTS_PER_PARTITION, total["bytes"] // BYTES_PER_PARTITION)


class OpenSequences:
    """Sequences of ``size`` tokens, counted and looked up by their remaining gap."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.by_gap: list[list[int]] = [[] for _ in range(size + 1)]
        self.opened = 0

    def even(self, length: int) -> int | None:
        """The gap to use for the smallest sum of squares, or None for a new sequence."""
        counts = self.counts
        change = np.where(counts[length:] > 0, 2 * (counts[:self.size - length + 1] - counts[length:] + 1), np.iinfo(np.int64).max)
        if counts[length]:
            change[0] = 1 - 2 * counts[length]
        left = int(np.argmin(change))
        return left + length if change[left] <= (2 * counts[self.size - length] + 1 if length < self.size else 0) else None

    def tightest(self, length: int) -> int | None:
        """The smallest gap that takes ``length`` tokens, or None."""
        gap = length + int(np.argmax(self.counts[length:] > 0))
        return gap if self.counts[gap] else None

    def place(self, length: int, gap: int | None) -> tuple[int, int]:
        """Put a piece into a sequence with this gap, or a new one; its number and the piece's offset."""
        counts, size = self.counts, self.size
        if gap is not None:
            left = gap - length
            sequence = self.by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, left, sequence = size, size - length, self.opened
            self.opened += 1
        if left:
            counts[left] += 1
            self.by_gap[left].append(sequence)
        return sequence, size - gap


def plan_places(lengths: np.ndarray, size: int = SEQUENCE_LENGTH) -> np.ndarray:
    """(sequence, offset) of each piece, best given in descending order of length."""
    first = OpenSequences(size)
    places = np.array([first.place(n, first.even(n)) for n in lengths.tolist()], np.int64).reshape(-1, 2)
    filled = np.bincount(places[:, 0], lengths, first.opened)
    again = np.flatnonzero(filled[places[:, 0]] < size)
    second = OpenSequences(size)
    for k in again.tolist():
        n = int(lengths[k])
        sequence, offset = second.place(n, second.tightest(n))
        places[k] = first.opened + sequence, offset
    return places


def pack(pieces: DataFrame, keys: list[str], partitions: int, length: str = "length", size: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each in a sequence of ``size`` tokens.

    ``keys`` identify a piece; they decide which of the ``partitions`` packs it
    and the order of placing among equal lengths.  Sequences are filled from offset 0 without
    gaps.  All other columns are carried along.  Lengths must be 1 to ``size``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(found) if (found := list(batches)) else None
        if held is not None:
            places = plan_places(held.column(length).to_numpy(), size)
            held = held.append_column("sequence_id", pa.array(places[:, 0] + (TaskContext.get().partitionId() << 32)))
            yield from held.append_column("offset", pa.array(places[:, 1])).to_batches()

    return (pieces.repartition(partitions, *keys).sortWithinPartitions(F.col(length).desc(), *keys)
            .mapInArrow(place, schema))
