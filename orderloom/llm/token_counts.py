"""Token counts of whole texts, in batches of even size.

Texts differ in length by orders of magnitude, so the encoder isn't given a
fixed number of texts but pieces of them with a fixed number of bytes: long
texts are cut at white space, where no token can cross, and short ones are put
together.  Only lengths leave the Python workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderloom.llm.word_tokens import word_encoder

#: Bytes of text that are encoded at once.
BATCH_BYTES = 4_000_000
_BREAKS = (b" ", b"\n", b"\t")


def safe_pieces(text: bytes, size: int) -> Iterator[bytes]:
    """Cut ``text`` before a white space, into pieces of ``size`` bytes or, for a longer word, more."""
    start = 0
    while len(text) - start > size:
        cut = max(text.rfind(x, start + 1, start + size) for x in _BREAKS)
        if cut < 0:
            cut = min((at for x in _BREAKS if (at := text.find(x, start + size)) >= 0), default=len(text))
        yield text[start:cut]
        start = cut
    yield text[start:]


def count_tokens(texts: pa.Array, tokenizer: str, batch_bytes: int = BATCH_BYTES) -> pa.Array:
    """Tokens of each text; null counts as empty."""
    encoder = word_encoder(tokenizer)
    counts = [0] * len(texts)
    batch, owners, size = [], [], 0

    def flush() -> None:
        for owner, n in zip(owners, encoder.count(batch).tolist(), strict=True):
            counts[owner] += n

    for row, value in enumerate(texts.cast(pa.large_binary())):
        for piece in safe_pieces(value.as_py() or b"", batch_bytes):
            if batch and size + len(piece) > batch_bytes:
                flush()
                batch, owners, size = [], [], 0
            batch.append(piece)
            owners.append(row)
            size += len(piece)
    flush()
    return pa.array(counts, pa.int64())


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is a tokenizer file that every executor can read, of a kind
    that drops white space.  No special tokens are added at the ends.  All rows
    and other columns stay; a null text counts as empty.
    """

    def counts(texts: pa.Array) -> pa.Array:
        return count_tokens(texts, tokenizer)

    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", F.arrow_udf(counts, "bigint")(F.col(text)))
            .withColumn("over_limit", F.col("n_tokens") > limit))
