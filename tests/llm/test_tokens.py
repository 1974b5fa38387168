import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm import sequence_packing, token_counts
from orderloom.llm.word_tokens import WordEncoder
from tests.llm.texts import ODD, documents


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    return [plain.encode(text or "", add_special_tokens=False).ids for text in ODD]


def test_counts_equal_the_tokenizer(spark, tokenizer, expected):
    rows = token_counts.with_token_counts(documents(spark), tokenizer).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == dict(enumerate(map(len, expected)))
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(ODD)}
    assert token_counts.with_token_counts(documents(spark, []), tokenizer).count() == 0


def test_pieces_are_cut_before_white_space_only():
    text = b"ab cd\nefghijklmnop q\tr"
    for size in range(1, 30):
        pieces = list(token_counts.safe_pieces(text, size))
        assert b"".join(pieces) == text
        assert [w for p in pieces for w in p.split()] == text.split()


def test_a_tokenizer_that_white_space_affects_is_refused():
    with pytest.raises(ValueError):
        WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packed_sequences_hold_every_document_once(spark, tokenizer, expected):
    pieces = sequence_packing.token_pieces(documents(spark), tokenizer)
    rows = sequence_packing.pack(pieces, ["doc_id", "piece"], 2).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(part) <= 2048
        ids[r.doc_id] += part
    assert ids == {i: [*x, 0] for i, x in enumerate(expected)}
    check_places(rows, 2048)
    assert rows[0].source.startswith("host")


def check_places(rows, size):
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values(), default=0) <= size
    return len(ends)


def test_packing_wastes_little(spark):
    lengths = spark.range(20_000).select("id", (1 + F.pmod(F.xxhash64("id"), F.lit(2048))).alias("length"))
    rows = sequence_packing.pack(lengths, ["id"], 1).collect()
    assert check_places(rows, 2048) <= 1.02 * sum(r.length for r in rows) / 2048
    assert sequence_packing.pack(lengths.limit(0), ["id"], 1).count() == 0


def test_checksums_can_be_taken_from_the_ids(spark, tokenizer, expected):
    rows = sequence_packing.token_pieces(documents(spark), tokenizer).select("doc_id", F.crc32("ids").alias("crc")).collect()
    short = {i: zlib.crc32(np.array([*x, 0], "<u4").tobytes()) for i, x in enumerate(expected) if len(x) < 2048}
    assert short.items() <= {r.doc_id: r.crc for r in rows if r.doc_id in short}.items()
