"""Address rules against a plain comparison of every rule with every address. All addresses are made up."""

import random

import pytest

from salescope.llm import common, url_rules

RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
    ("block", "com/de/"), ("allow", "a.example.org/es/x"), ("block", "a.net/bc"), ("block", "net/a.bc"),
    ("block", "é.com/ü"), ("allow", "com/"),
]
ODD = [
    None, "", "no address", "://", "http://", "https://ORG/", "http://org", "http://example.org?x=/es/", "ftp://example.org/es#/",
    "http://notexample.org/es/", "http://example.org/ES/", "http://example.org/en/12/3", "x://a://example.org/es/",
    "http://u@example.org:80/es/", "http://.org/", "http://..com/de/", "http://É.com/ü", "http://é.com/ü/1", "http://a.net/bcd",
    "http://a.com/de/\n?", "http://" + "x." * 500 + "com/de/" + "long/" * 5000,
]


def brute_force(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        rest = rest.split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    best = None
    for verdict, text in RULES:
        name, slash, start = text.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + start):
            best = max(best or (0,), (len(text), len(name), verdict, text))
    return host, path, best and best[3], best[2] if best else "allow"


@pytest.mark.parametrize("limit", [common.BROADCAST_BYTES, 0])
def test_verdicts_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(common, "BROADCAST_BYTES", limit)
    rng = random.Random(1)
    urls = ODD + ["http://www.example.org/es/1"] * 200
    for _ in range(300):
        host = ".".join(rng.choices(["a", "example", "b"], k=rng.randint(0, 3)) + [rng.choice(["org", "com", "net"])])
        urls.append(f"http://{host}/" + "/".join(rng.choices(["es", "en", "de", "fr", "1", "12", "bc", "x"], k=rng.randint(0, 3))))
    # Columns with names used for results or inside the operator.
    pages = spark.createDataFrame([(i, u, "old", 7) for i, u in enumerate(urls)], "page_id long, url string, rule string, _hit int")
    rules = url_rules.rule_table(spark, RULES + RULES[:2])
    got = url_rules.judge_urls(pages.repartition(6), rules)
    assert got.columns == ["page_id", "url", "_hit", "host", "path", "rule", "verdict"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert found == {i: brute_force(u) for i, u in enumerate(urls)}


def test_no_addresses_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/")], "page_id long, url string")
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, RULES)).count() == 0
    got = url_rules.judge_urls(pages, url_rules.rule_table(spark, []), default="block").collect()
    assert [(r.rule, r.verdict) for r in got] == [(None, "block")] * 2
