import numpy as np
import pyarrow as pa

from orderloom.llm import near_duplicates
from tests.conftest import data_dir
from tests.llm.test_contamination import words
from tests.llm.texts import ODD, documents


def brute_force(texts):
    """Classes that connect texts with enough five-word runs in common, each run labelled with its occurrence."""
    runs = []
    for text in texts:
        w, seen, own = words(text), {}, set()
        for i in range(max(1, len(w) - 4) if w else 0):
            run = tuple(w[i:i + 5])
            seen[run] = seen.get(run, 0) + 1
            own.add((run, seen[run]))
        runs.append(own)
    classes = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if (texts[i] or "") == (texts[j] or "") or runs[i] and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    return dict(enumerate(classes))


def check(spark, texts):
    rows = near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.class_id for r in rows} == brute_force(texts)


def test_odd_texts_copies_and_a_chain_of_edits(spark):
    base = [f"word{i}" for i in range(200)]
    edited = [" ".join(w if i not in at else "edit" for i, w in enumerate(base)) for at in ({10}, {10, 60}, {10, 60, 110}, {60, 110, 160, 190}, range(0, 200, 9))]
    check(spark, [*ODD, *edited, " ".join(base), *["the same text in many places of it"] * 30])


def test_corpus_classes_equal_a_plain_comparison(spark):
    rows = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").orderBy("doc_id").collect()
    check(spark, [r.text for r in rows])


def test_a_group_of_texts_that_are_alike_but_not_all_near_duplicates(spark):
    random = np.random.default_rng(5)
    base = [f"word{i}" for i in range(300)]
    check(spark, [" ".join(np.where(random.random(300) < share, f"edit{k}", base)) for k, share in enumerate(np.linspace(0.0, 0.09, 90))])


def test_alignment_depends_on_order():
    base = [f"word{i}" for i in range(100)]
    same, moved = " ".join(base), " ".join(base[50:] + base[:50])
    assert near_duplicates.align(pa.array([same, same, None]), pa.array([same, moved, ""])).to_pylist()[0] == 1.0
    assert near_duplicates.align(pa.array([same]), pa.array([moved])).to_pylist()[0] < 0.5


def test_no_documents(spark):
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).count() == 0


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    random = np.random.default_rng(6)
    base = [f"word{i}" for i in range(300)]
    check(spark, [" ".join(np.where(random.random(300) < share, f"edit{k}", base)) for k, share in enumerate(np.linspace(0.0, 0.09, 90))])


def test_every_pair_of_blocks_is_compared(monkeypatch, spark):
    """The second text is like the third only, and each text has a block of its own."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 200)
    base = [f"word{i}" for i in range(200)]
    edited = [[w if i not in at else "edit" for i, w in enumerate(base)] for at in ({10, 60}, {10, 60, 110, 130, 150}, {10, 60, 110, 130, 150, 170, 190})]
    check(spark, [" ".join(text) for text in [base, *edited]])
