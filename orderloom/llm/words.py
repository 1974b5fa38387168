"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Word-level statistics over long texts are too slow one Python object at a time,
so the texts of a batch are laid end to end and cut into words with array
operations.  Two words get the same hash if their bytes are equal; different
words collide with a probability near 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are processed in groups of about this many bytes, as arrays over a group take some 50 times its size; a longer text forms a group of its own.
GROUP_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for the byte values in the inclusive ranges."""
    mask = np.zeros(256, bool)
    for first, last in ranges:
        mask[first:last + 1] = True
    return mask


#: Blank, tab and the line separators.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII character except digits and lower-case letters (texts are lower-cased first).
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: For ``bytes.translate``: A-Z to a-z, all else unchanged.
LOWER_ASCII = bytes(range(256)).lower()


class Words(NamedTuple):
    """Words of a group of texts; those of text ``i`` are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {_BASE: _powers(_BASE, 1 << 16), _INVERSE: _powers(_INVERSE, 1 << 16)}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next group up to a few groups' size."""
    if len(_POWERS[base]) < n:
        table = _powers(base, n + n // 8)
        if n > 4 * GROUP_BYTES:
            return table
        _POWERS[base] = table
    return _POWERS[base]


def split_words(texts: list[bytes], separators: np.ndarray) -> Words:
    """Cut UTF-8 texts into maximal runs of bytes outside ``separators`` (which must hold the blank)."""
    joined = b" ".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.concatenate([[1], 1 + np.cumsum(lengths + 1)])
    edges = np.flatnonzero(np.diff(separators[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, text_starts), data, text_starts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words, in order; windows may cross texts."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


def text_groups(texts: pa.Array, max_bytes: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The texts of an Arrow column as UTF-8, null as empty, in groups of bounded size."""
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        value = text.as_py() or b""
        if group and size + len(value) > max_bytes:
            yield group
            group, size = [], 0
        group.append(value)
        size += len(value)
    if group:
        yield group
