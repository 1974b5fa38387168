import re

import pytest

from orderloom.llm import url_templates
from orderloom.llm.queries import URL_RULES


def expected(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    for rule in sorted(URL_RULES, key=len, reverse=True):
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            return host, path, rule
    return host, path, None


URLS = [None, "", "no scheme/en/1", "http://", "http://Example.COM/en/1", "https://www.example.com/en/2?q=1", "https://a.www.example.com/en/x#y",
        "http://x.net/es/5", "http://x.net/esp", "http://badexample.com/en/1", "http://com", "http://x.org?u=http://y.com/en/", "http://x.org#a/b",
        "http://x.net/fr/a\nb", "http://x.org//double//slash/", "http://x.org/a/b/c/d/e/f/g", "a://b://c/d", "http://Ünï.org/É/1"]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, None, "other") for i, u in enumerate(URLS * 2)], "page_id bigint, url string, good boolean, purity string")
    rows = url_templates.judge_urls(pages, URL_RULES).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        assert (r.host, r.path, r.rule) == expected(URLS[r.page_id % len(URLS)]), URLS[r.page_id % len(URLS)]
        assert r.verdict == (URL_RULES[r.rule] if r.rule else "allow")


def test_an_impure_branch_is_blocked_and_similar_ones_are_merged(spark):
    rows = [(f"http://shop.org/{branch}/{i}.html", branch != "spam" if i % 2 else None)
            for branch in ("news", "blog", "help", "spam") for i in range(200)]
    judged = url_templates.judge_urls(spark.createDataFrame(rows, "url string, good boolean"), {}).collect()
    assert {(r.template, r.verdict) for r in judged} == {("/*/*", "allow"), ("/spam/*", "block")}


def test_a_bad_section_is_blocked_among_hundreds_and_far_down(spark):
    sections = ["spam", *("".join(chr(97 + int(d)) for d in f"{i:03}") for i in range(150))]
    rows = [(f"http://wide.org/{s}/{i}", s != "spam") for s in sections for i in range(40)]
    rows += [(f"http://deep.org/a/b/c/d/e/{s}/{i}", s != "spam") for s in ("news", "blog", "spam") for i in range(40)]
    rows += [(f"http://slugs.org/{s}", k % 20 > 0) for k, s in enumerate(sections)] + [("http://trap.org" + "/x" * 900, None)]
    judged = url_templates.judge_urls(spark.createDataFrame(rows, "url string, good boolean"), {}).collect()
    assert {(r.host, r.template, r.verdict) for r in judged} == {
        ("wide.org", "/*/*", "allow"), ("wide.org", "/spam/*", "block"), ("deep.org", "/*/*/*/*/*/*/*", "allow"),
        ("deep.org", "/*/*/*/*/*/spam/*", "block"), ("slugs.org", "/*", "allow"), ("trap.org", "/*" * 900, "allow")}


@pytest.mark.parametrize("column", ["url string, good boolean"])
def test_no_pages(spark, column):
    assert url_templates.judge_urls(spark.createDataFrame([], column), URL_RULES).count() == 0
