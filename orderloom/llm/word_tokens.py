"""Token ids of whole texts, encoded one distinct word at a time.

Tokenizers that drop white space give a text the ids of its words, one word
after the other.  Corpora repeat their words, so each worker encodes only words
that it hasn't met lately, in batches, and copies the ids of the others.  Words are
told apart by 64-bit hashes and laid out with array operations.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from orderloom.llm.words import WHITE_SPACE, split_words

#: Ids that a worker remembers; beyond that it forgets all words and starts anew.
MAX_IDS = 3_000_000
#: Ids are little-endian unsigned 32-bit numbers.
ID_BYTES = 4


class TokenIds(NamedTuple):
    """Ids of some texts; those of text ``i`` are ``ids[first[i]:first[i + 1]]``."""

    ids: np.ndarray
    first: np.ndarray


class WordEncoder:
    """Encodes UTF-8 texts without special tokens added at either end.

    Strings of special tokens inside a text are handled as the tokenizer's
    default does.  Raises ValueError for a tokenizer that white space affects.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        one, two, both = self._encode([b"One,", b"two", b" One,\n\t two\r\v\f"])
        if one + two != both:
            raise ValueError(f"{path}: tokens depend on white space, so words can't be encoded alone")
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size() + 1, bool)
        self._ends_word[[k for token, k in self._tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        # sorted hashes of words and the words' numbers; a dict would take ten times the memory
        self._hashes, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._ends = array("I"), array("q", [0])

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        return [x.ids for x in self._tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]

    def _learn(self, words: list[bytes], one_end: bool) -> None:
        """Encode words and remember their ids, in order; ``one_end``: each word has one end mark, if the tokenizer sets any."""
        for start in range(0, len(words), 1000):
            run = words[start:start + 1000]
            ids, ends = [], np.zeros(0, np.int64)
            if one_end and self._ends_word.any():  # many words in one text take half the time
                (ids,) = self._encode([b" ".join(run)])
                ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) != len(run):
                each = self._encode(run)
                ids, ends = [x for word in each for x in word], np.cumsum([len(word) for word in each])
            self._ends.extend((ends + len(self._ids)).tolist())
            self._ids.extend(ids)

    def _words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words, to look their ids up by, and where each text's words begin."""
        words = split_words(texts, WHITE_SPACE)
        hashes, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._ids) > MAX_IDS:
            self._forget()
        places = np.searchsorted(self._hashes, hashes)
        new = np.flatnonzero(np.append(self._hashes, np.uint64(0))[places] != hashes)
        data = words.data.data
        fresh = [bytes(data[words.starts[k]:words.ends[k]]) for k in at[new].tolist()]
        # words of letters only are never taken apart, so each has one end
        letters = np.array([word.isalpha() or word.decode("utf-8", "replace").isalpha() for word in fresh], bool)
        numbers = np.zeros(len(new), np.int64)
        for kind in (True, False):
            some = np.flatnonzero(letters == kind)
            numbers[some] = np.arange(len(some)) + len(self._ends) - 1
            self._learn([fresh[k] for k in some.tolist()], one_end=kind)
        self._hashes = np.insert(self._hashes, places[new], hashes[new])
        self._numbers = np.insert(self._numbers, places[new], numbers)
        return self._numbers[np.searchsorted(self._hashes, hashes)][inverse], words.first

    def count(self, texts: list[bytes]) -> np.ndarray:
        """The number of tokens of each text."""
        words, first = self._words(texts)
        sums = np.append(0, np.cumsum(np.diff(np.array(self._ends))[words]))
        return np.diff(sums[first])

    def encode(self, texts: list[bytes]) -> TokenIds:
        words, first = self._words(texts)
        ends = np.array(self._ends)
        starts, lengths = ends[words], np.diff(ends)[words]
        sums = np.append(0, np.cumsum(lengths))
        places = np.repeat(starts - sums[:-1], lengths)
        places += np.arange(len(places))
        return TokenIds(np.array(self._ids, np.uint32)[places], sums[first])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for the tokenizer file at ``path`` (readable on every executor)."""
    return WordEncoder(path)
