"""URL rules case by case, and trust against a plain power iteration."""

from __future__ import annotations

import pytest

from tableguard.llm.url_filter import judge_pages, spread_trust

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
SCHEMA = "page_id BIGINT, url STRING, html STRING, host INT"


def pages(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://EXAMPLE.org/en/12?q=1", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://a.example.org/en/2#x", "a.example.org", "/en/2", "org/", "allow"),
    ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://x.com?u=http://y.com/de/", "x.com", "", None, "allow"),
    ("https://x.com/de/a://b", "x.com", "/de/a://b", "com/de/", "block"),
    ("x.com/de/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_rules(spark, url, host, path, rule, verdict):
    [r] = judge_pages(pages(spark, [(1, url, None)]), RULES).collect()
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_hosts_go_by_their_links(spark):
    good, bad = '<a href="https://Friend.net/x">', "<A HREF='//shop.com/de/1'> <a href=/own>"
    rows = [(1, "http://a.org/1", good), (2, "http://shop.com/de/1", None), (3, "http://link.net/", bad),
            (4, "http://friend.net/", ""), (5, "http://alone.net/", "<a href=x>"), (5, "http://alone.net/", "<a href=x>")]
    got = sorted((r.page_id, r.verdict) for r in judge_pages(pages(spark, rows), RULES).collect())
    assert got == [(1, "allow"), (2, "block"), (3, "block"), (4, "allow"), (5, "allow"), (5, "allow")]
    assert judge_pages(pages(spark, []), RULES).collect() == []


def test_trust_equals_plain_iteration(spark):
    links = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2), ("d", "c", 5), ("c", "d", 2)]
    seeds = {"a": (2, 0), "b": (1, 1), "d": (0, 3)}
    got = spread_trust(spark.createDataFrame(links, "src STRING, dst STRING, n LONG"),
                       spark.createDataFrame([(h, *w) for h, w in seeds.items()], "host STRING, trusted LONG, blocked LONG"),
                       damping=0.6, tolerance=1e-6)
    for k, name in enumerate(("trust", "distrust")):
        steps = [(s, d, n) if k == 0 else (d, s, n) for s, d, n in links]
        start = {h: seeds.get(h, (0, 0))[k] / sum(w[k] for w in seeds.values()) for h in "abcd"}
        now = dict(start)
        for _ in range(60):
            now = {h: 0.4 * start[h] + 0.6 * sum(
                now[s] * n / sum(m for x, _, m in steps if x == s) for s, d, n in steps if d == h) for h in "abcd"}
        assert {r.host: r[name] for r in got.collect()} == pytest.approx(now, abs=1e-5)
