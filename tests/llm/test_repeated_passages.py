import re

from orderloom.llm.repeated_passages import without_repeated_passages
from tests.conftest import data_dir
from tests.llm.texts import ODD, documents


def brute_force(rows):
    """Kept words and removed positions per row of (id, text), by comparing every window of thirteen words."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (key, _), w in zip(rows, words, strict=True):
        for i in range(len(w) - 12):
            window = tuple(w[i:i + 13])
            first[window] = min(first.get(window, key), key)
    out = []
    for (key, _), w in zip(rows, words, strict=True):
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < key for j in range(i, i + 13)}
        out.append((len(w), sorted(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def found(df):
    return [(r.n_words, [j for s in r.repeats for j in range(s.first_word, s.end_word)], r.kept_text) for r in df.orderBy("doc_id").collect()]


def test_passages_between_few_words_and_many_contexts(spark):
    shared = [f"s{i}" for i in range(40)]
    texts = [" ".join([*(f"a{k}-{i}" for i in range(k % 7)), *shared[k % 9:k % 9 + 8 + k % 20], *(f"b{k % 5}-{i}" for i in range(15))]) for k in range(120)]
    texts += [*ODD, *ODD, " ".join(shared), " ".join(shared * 3), "five words in many places " + " ".join(map(str, range(30))),
              *(f"{k} {k + 1} {k + 2} {k + 3} {k + 4} {k + 5} {k + 6} {k + 7} five words in many places {k} {k + 1} {k + 2} {k + 3} {k + 4} {k + 5} {k + 6} {k + 7}" for k in range(60)),
              *["one text of exactly thirteen words that stands in very many different documents"] * 50]
    df = without_repeated_passages(documents(spark, texts).repartition(5))
    assert found(df) == brute_force(list(enumerate(texts)))
    assert df.columns == ["doc_id", "text", "source", "n_words", "n_removed", "repeats", "kept_text"]


def test_corpus_equals_a_plain_comparison(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    assert found(without_repeated_passages(docs)) == brute_force([(r.doc_id, r.text) for r in docs.orderBy("doc_id").collect()])


def test_repeated_ids_missing_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(2, text, "x"), (2, text, "x"), (None, text, "y"), (5, f"new {text} words", "z"), (1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, `key.of row` string")
    out = {(r.doc_id, r.n_words, r.n_removed, r.kept_text, r["key.of row"]) for r in without_repeated_passages(docs).collect()}
    assert out == {(2, 20, 0, text, "x"), (None, 20, 20, "", "y"), (5, 22, 20, "new words", "z"), (1, 0, 0, "", None)}
    assert without_repeated_passages(docs.limit(0)).count() == 0
