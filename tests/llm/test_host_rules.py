import re

from orderloom.llm import host_rules
from tests.llm.texts import ODD, documents


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(spark):
    rows = host_rules.apply_host_rules(documents(spark)).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        m = row.quality_measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == brute_force(row.text), row.doc_id
        assert row.base_failed == (m.n_words < 20 or 100 * m.n_repeat_words > 30 * m.n_words)
        assert not (row.base_failed and row.kept)
        assert row.n_words == "kept as it is"


def test_a_poor_host_is_judged_strictly_and_keeps_clean_documents(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    marked = clean + " #" * 10
    texts = [clean, marked, *["bad"] * 200, clean, marked, *[clean] * 200]
    docs = documents(spark, texts, source=lambda i: "poor" if i < 202 else "good")
    kept = {r.doc_id: r.kept for r in host_rules.apply_host_rules(docs).collect()}
    assert kept[0] and not kept[1] and kept[202] and kept[203]


def test_a_small_host_is_not_judged_by_chance(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = ["short", *[clean if i % 10 else "short" for i in range(400)]]
    rated = host_rules.measured(documents(spark, texts, source=lambda i: "tiny" if i == 0 else f"host{i % 4}"))
    hosts = {r.host: r for r in host_rules.host_verdicts(rated, "source").collect()}
    assert hosts["tiny"].n_failed == hosts["tiny"].n_docs == 1 and hosts["tiny"].strictness < 1.2


def test_empty_table_and_missing_hosts(spark):
    assert host_rules.apply_host_rules(documents(spark, [])).count() == 0
    rows = host_rules.apply_host_rules(documents(spark, ["a b c"], source=lambda i: None)).collect()
    assert rows[0].host_failure_rate is None and rows[0].kept is False
