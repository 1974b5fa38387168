import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom import session
from orderloom.llm import line_dedup
from tests.conftest import data_dir
from tests.llm.test_contamination import words
from tests.llm.texts import ODD, documents


def brute_force(texts):
    """Each line against all earlier ones."""
    lines = [(i, k, frozenset(words(line))) for i, text in enumerate(texts) for k, line in enumerate((text or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    seen, repeated = {}, set()
    for doc, k, line in lines:
        if line in seen or any(len(line & other) >= 0.8 * len(line | other) for other in seen
                               if 0.8 * len(line) <= len(other) <= len(line) / 0.8):
            repeated.add((doc, k))
        seen.setdefault(line, (doc, k))
    return repeated


def check(spark, texts):
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert {(r.doc_id, r.line) for r in rows} == brute_force(texts) and len(rows) == len(brute_force(texts))
    for r in rows:
        assert (r.of_doc, r.of_line) < (r.doc_id, r.line)
        a, b = (set(words(texts[d].split("\n")[k])) for d, k in ((r.doc_id, r.line), (r.of_doc, r.of_line)))
        assert len(a & b) >= 0.8 * len(a | b)
    different = {frozenset(words(line)) for text in texts for line in (text or "").split("\n")} - {frozenset()}
    for r in rows:
        line = frozenset(words(texts[r.doc_id].split("\n")[r.line]))
        assert r.n_similar == sum(len(line & other) >= 0.8 * len(line | other) for other in different) - 1


def test_odd_texts_and_many_variants_of_a_line(spark):
    base = [f"word{i}" for i in range(30)]
    variants = [" ".join(w if i != k else f"other{k}" for i, w in enumerate(base)) for k in range(30)]
    cut = [" ".join(base[k:]) for k in range(12)]
    check(spark, [*ODD, *variants, "\n".join(cut), "\n\na b c d e\n" + variants[3] + "\n e d c b a!", *["to be or not to be that is it"] * 40])


def test_lines_of_frequent_words_are_compared_with_all_earlier_ones(spark):
    """Every word is in the first words of far more lines than are compared at first."""
    chance = random.Random(5)
    vocabulary = [f"w{i}" for i in range(25)]
    lines = [" ".join(chance.sample(vocabulary, 10)) for _ in range(600)]
    check(spark, ["\n".join(lines[:300]), *lines[300:]])


@pytest.mark.parametrize("batch", [1, 7, 1000])
@pytest.mark.parametrize("pairs_at_once", [5, 1 << 19])
def test_each_round_pairs_lines_with_the_next_earlier_ones(monkeypatch, batch, pairs_at_once):
    """Whatever the sizes of batches and steps, the rounds together pair every two lines that share a word, each pair once per word."""
    monkeypatch.setattr(line_dedup, "PAIRS_AT_ONCE", pairs_at_once)
    words = np.repeat(np.array([-9, 0, 4, 70], np.int32), [1, 40, 3, 25])
    n = len(words)
    # four words a line: the first is shared, the others are its own and change no summary
    sets = pa.RecordBatch.from_pydict({"key": np.arange(n), "words": pa.array([[w, *[1000] * 3] for w in words.tolist()], pa.list_(pa.int32()))})
    expected = [(x, y) for x in range(n) for y in range(x + 1, n) if words[x] == words[y]]
    for blocks in (np.ones(line_dedup.FREQUENCY_CLASSES, int), np.full(line_dedup.FREQUENCY_CLASSES, 3)):
        found = []
        for turn in range(3):
            dealt = [out for k in range(0, n, batch) for out in line_dedup._dealt_words(blocks, 2, 3, turn)([sets.slice(k, batch)])]
            rows = pa.Table.from_batches(dealt).sort_by("bucket").combine_chunks()
            found += [pair for out in line_dedup._likely_pairs(rows.to_batches(max_chunksize=batch))
                      for pair in zip(out["x"].to_pylist(), out["y"].to_pylist(), strict=True)]
        assert sorted(found if blocks[0] == 1 else set(found)) == expected


def test_every_match_of_a_line_is_counted(spark):
    """The last line matches two earlier ones that don't match each other."""
    base = [f"w{i}" for i in range(20)]
    texts = [" ".join(["a", "b", *base[2:]]), " ".join([*base[:18], "c", "d"]), " ".join(base), " ".join(base)]
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert {(r.doc_id, r.of_doc, r.n_similar) for r in rows} == {(2, 0, 2), (3, 0, 2)}


def test_many_variants_of_a_line_are_counted_without_storing_their_pairs(spark, monkeypatch):
    """400 variants make 79,800 matches; what is stored grows with the lines."""
    rows = []

    def cut_lineage(df):
        stored = session.cut_lineage(df)
        rows.append(stored.count())
        return stored

    monkeypatch.setattr(line_dedup, "cut_lineage", cut_lineage)
    monkeypatch.setattr(line_dedup, "FULL_BLOCK_LINES", 150)
    lines = [" ".join([*(f"w{i}" for i in range(20)), f"own{k}"]) for k in range(400)]
    found = line_dedup.repeated_lines(documents(spark, ["\n".join(lines[:100]), *lines[100:]])).collect()
    assert len(found) == 399 and {(r.of_doc, r.of_line, r.n_similar) for r in found} == {(0, 0, 399)}
    assert max(rows) <= 10 * len(lines)


@pytest.mark.parametrize("words_at_once", [1, 500, 1 << 22])
@pytest.mark.parametrize("batch", [1, 7, 1000])
def test_lines_compared_at_their_words_match_once(monkeypatch, words_at_once, batch):
    """Whatever the sizes of batches and steps, each match counts at the first word that two lines share."""
    monkeypatch.setattr(line_dedup, "WORDS_AT_ONCE", words_at_once)
    chance = random.Random(3)
    lines = [sorted(chance.sample(range(12), chance.randint(8, 11))) for _ in range(90)]
    rows = sorted((word, 0, 0, 0, number, place, line) for number, line in enumerate(lines) for place, word in enumerate(line))
    names = {"word": pa.int32(), "low": pa.int32(), "high": pa.int32(), "block": pa.int32(), "number": pa.int64(), "place": pa.int32(),
             "words": pa.list_(pa.int32())}
    table = pa.table([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), names.values(), strict=True)], list(names))
    n, least = {}, {}
    for out in line_dedup._matches_of_lines(iter(table.to_batches(max_chunksize=batch))):
        for row in out.to_pylist():
            n[row["number"]] = n.get(row["number"], 0) + row["n"]
            least[row["number"]] = min(least.get(row["number"], 90), row["least"])
    similar = {i: [j for j, b in enumerate(lines) if j != i and len({*a} & {*b}) >= 0.8 * len({*a} | {*b})] for i, a in enumerate(lines)}
    assert n == {i: len(found) for i, found in similar.items() if found}
    assert least == {i: found[0] for i, found in similar.items() if found}


def test_short_lines_and_lines_without_blanks_are_compared(spark):
    texts = ["Read more\n這是一個句子\none two three four\n---\n", "read MORE!\n這是一個句子\none two three four five\n---", "read\n這是另一個句子\none two three\nread more"]
    check(spark, texts)
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.of_doc, r.of_line) for r in rows} == {(1, 0, 0, 0), (1, 1, 0, 1), (1, 2, 0, 2), (2, 3, 0, 0)}


def test_one_word_lines_with_half_a_hash_in_common_stay_apart():
    """Among so many words, some pairs agree in the 32 bits that sets of words keep."""
    lines = line_dedup.line_sets([b"\n".join(b"w%d" % i for i in range(300_000))])
    assert len(set(lines.words.tolist())) < len(set(lines.key.tolist())) == 300_000


def test_corpus_lines_equal_a_plain_comparison(spark):
    rows = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").orderBy("doc_id").collect()
    check(spark, [r.text for r in rows])


def test_lines_are_taken_out_of_the_texts(spark):
    docs = documents(spark, ["a b c d e\nnew\n", "x\nA b c d e.\n\ny", None, ""])
    clean = line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs))
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {0: "a b c d e\nnew\n", 1: "x\n\ny", 2: None, 3: ""}


def test_no_documents(spark):
    assert line_dedup.repeated_lines(documents(spark, [])).count() == 0


def test_very_many_lines_of_one_text_are_removed_in_a_row(spark):
    lines = [f"line {i}" for i in range(100_000)]
    gone = spark.range(100_000).where("id % 3 <> 1").select(F.lit(1).alias("doc_id"), F.col("id").alias("line"))
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "a\n\nb"), (3, None)], "doc_id int, text string")
    out = {r.doc_id: r.text for r in line_dedup.remove_lines(docs, gone).collect()}
    assert out == {1: "\n".join(lines[1::3]), 2: "a\n\nb", 3: None}
