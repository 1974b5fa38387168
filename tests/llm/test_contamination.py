import re

from orderloom.llm import contamination
from tests.llm.texts import ODD, PHRASE, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, PHRASE), (2, "three FOUR five six seven eight, nine ten eleven twelve and"), (3, "MIT license"), (10, ""), (4, None),
         (1, PHRASE), (None, "gnu general"), (7, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"), (8, "—")]


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text):
    doc, hit, found = words(text), set(), set()
    for item, item_text in ITEMS:
        w = words(item_text)
        for window in ([w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []):
            for i in range(len(doc) - len(window) + 1):
                if doc[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(doc), len(hit), sorted(found)


def check(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    rows = contamination.with_findings(documents(spark), items).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert (r.n_words, r.n_hit, r.found_items) == brute_force(r.text), r.doc_id
        for f in r.findings:
            assert words(r.text[f.first_char:f.end_char]) == words(r.text)[f.first_word:f.end_word]


def test_findings_equal_a_plain_search(spark):
    check(spark)


def test_more_items_than_one_automaton_takes(spark, monkeypatch):
    monkeypatch.setattr(contamination, "MAX_ITEM_CHARS", 60)
    check(spark)


def test_no_items_or_documents(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert contamination.with_findings(documents(spark, []), items).count() == 0
    assert {r.n_hit for r in contamination.with_findings(documents(spark), items.limit(0)).collect()} == {0}
