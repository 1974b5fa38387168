import math
import re
from collections import Counter

from orderloom.llm import lexical_search
from tests.conftest import data_dir
from tests.llm.texts import ODD, documents


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(docs, items, top=20):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    holding = Counter(t for _, c in counts for t in c)
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in items:
        scored = []
        for key, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            scored += [(-score, key)] if score > 0 else []
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def found(docs, items, **options):
    return sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in lexical_search.best_documents(docs, items, **options).collect()), key=str)


def test_odd_texts_ties_and_repeated_terms(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SCORES", 50)
    texts = [*ODD, *[f"common word number {i % 4}" for i in range(60)], "word common word"]
    items = [("a", "common word word"), ("b", None), ("c", "—"), ("d", "Ünïcode MIT license 3"), ("e", "nowhere"), ("f", "NUMBER 1"), (None, "x w5")]
    table = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    assert found(documents(spark, texts).repartition(4), table) == brute_force(list(enumerate(texts)), items)
    assert found(documents(spark, texts), table, top=1) == brute_force(list(enumerate(texts)), items, 1)


def test_search_texts_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "MAX_ITEM_CHARS", 60)
    items = [(str(i), f"{w} mit license") for i, w in enumerate(["one", "two", "three", "word", "same", "other"] * 2)]
    assert found(documents(spark), spark.createDataFrame(items, "item_id string, text string")) == brute_force(list(enumerate(ODD)), items)


def test_empty_tables_and_missing_ids(spark):
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    docs = spark.createDataFrame([(None, "word"), (7, "word"), (7, "word"), (8, "else")], "doc_id bigint, text string")
    assert [r[2] for r in found(docs, items)] == [7, 7, None]
    assert found(docs.limit(0), items) == [] and found(docs, items.limit(0)) == []


def test_corpus_equals_a_plain_search(spark):
    folder = data_dir("sf0.001")
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    assert found(docs, items) == brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.distinct().collect()])
