"""Quality rules against plain counting, and host verdicts on small tables."""

from __future__ import annotations

import random
import re

import pytest

from tableguard.llm import quality

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def plain_counts(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    hit = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit)


def test_counts_match_plain_counting(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "x x x x x", "é ü b # *\r\nline\nline\n\nline \n"]
    texts += ["".join(rng.choice(["a", "b", "cc", " ", " ", "\n", "|"]) for _ in range(rng.randint(1, 120))) for _ in range(150)]
    texts.append("one two three four " * 4000)
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r[c] for c in quality.METRICS) for r in quality.with_metrics(df).drop("text").collect()}
    for i, t in enumerate(texts[:-1]):
        assert got[i] == plain_counts(t), t
    assert got[len(texts) - 1] == (16000, 60000, 0, 0, 16000)


def judged(spark, rows):
    m = quality.with_metrics(spark.createDataFrame(rows, SCHEMA))
    return quality.judge(m, quality.host_verdicts(m)).collect()


@pytest.fixture(scope="module")
def good_text():
    rng = random.Random(1)
    return lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80))


def test_a_bad_host_takes_its_clean_documents_along(spark, good_text):
    rows = [(i, good_text(), "fine") for i in range(60)] + [(100 + i, "buy now", "spam") for i in range(60)]
    rows += [(200, good_text(), "spam"), (201, good_text(), None), (202, "short", "fine"), (203, None, None)]
    kept = {r.doc_id for r in judged(spark, rows) if r.kept}
    assert kept == set(range(60)) | {201}


def test_few_failures_do_not_condemn_a_small_host(spark, good_text):
    rows = [(i, good_text(), f"h{i % 9}") for i in range(90)] + [(500, "too short", "tiny"), (501, good_text(), "tiny")]
    assert {r.doc_id for r in judged(spark, rows) if not r.kept} == {500}


def test_empty_table_and_repeated_rows(spark, good_text):
    assert judged(spark, []) == []
    t = good_text()
    assert [r.kept for r in judged(spark, [(1, t, "a"), (1, t, "a")])] == [True, True]
