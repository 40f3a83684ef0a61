"""Planted benchmark items are found, and nothing else."""

from __future__ import annotations

import random
from collections import Counter

from tableguard.llm.decontamination import find_leaks, without_leaks

SCHEMA = "doc_id BIGINT, text STRING, leak INT"


def test_planted_items(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
    text = lambda n: [word() for _ in range(n)]
    items = [text(n) for n in (5, 12, 30, 30, 61, 120)]
    rows, want = [], set()
    for i in range(60):
        body = text(rng.randint(0, 300))
        at = rng.randint(0, len(body))
        if i % 3 == 0:  # whole, in another case
            k = i // 3 % 6
            body[at:at] = [w.upper() for w in items[k]]
            want.add((i, k))
        elif i % 3 == 1:  # one word changed at the edge: 25 of 27 shingles stay
            body[at:at] = [*items[2][:-1], word()]
            want.add((i, 2))
        else:  # a half is no leak
            body[at:at] = items[4][:30]
        rows.append((i, " ".join(body), 0))
    rows += [(100, None, 0), (101, "", 0), (None, "x " + " ".join(items[5]), 0), (103, " ".join(items[3]), 0), (103, " ".join(items[3]), 0)]
    want |= {(None, 5), (103, 3)}
    docs = spark.createDataFrame(rows, SCHEMA)
    bench = spark.createDataFrame([*[(k, " ".join(t)) for k, t in enumerate(items)], (9, None), (10, "a b c"), (None, "")], "item_id BIGINT, text STRING")
    found = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    bad = {i for i, _ in want}
    assert sorted(r.doc_id for r in without_leaks(docs, bench).collect()) == sorted(r[0] for r in rows if r[0] not in bad)
    assert find_leaks(docs, bench.limit(0)).collect() == [] and find_leaks(docs.limit(0), bench).collect() == []


def test_a_document_shorter_than_the_item(spark):
    item = [f"w{i}" for i in range(59)]
    rows = [(1, item[:-1]), (2, item[1:]), (3, item[:46]), (4, item[:45]), (5, item[:29] + item[30:])]
    docs = spark.createDataFrame([(i, " ".join(w), 0) for i, w in rows], SCHEMA)
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item[:50]))], "item_id BIGINT, text STRING")
    found = {(r.doc_id, r.item_id): (r.start, r.n_words, round(r.similarity, 3)) for r in find_leaks(docs, bench).collect()}
    assert {k: v for k, v in found.items() if k[1] == 7} == {
        (1, 7): (0, 58, 0.982), (2, 7): (0, 58, 0.982), (3, 7): (0, 46, 0.764), (5, 7): (0, 58, 0.847)}
    assert found[1, 8] == (0, 50, 1.0) and found[4, 8] == (0, 45, 0.891)


def test_similarity_alone_decides(spark):
    rng = random.Random(8)
    items = [[f"{rng.getrandbits(40):x}" for _ in range(53)] for _ in range(300)]
    docs = spark.createDataFrame([(k, " ".join(["before", *w[:-7], *["other"] * 7, "after"]), 0) for k, w in enumerate(items)], SCHEMA)
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id BIGINT, text STRING")
    found = find_leaks(docs, bench).collect()  # 42 of 56 shingles are shared
    assert sorted((r.doc_id, r.item_id, r.start) for r in found) == [(k, k, 1) for k in range(300)]


def test_moved_text_is_found(spark):
    item = [f"w{i}" for i in range(60)]
    other = [f"x{i}" for i in range(90)]
    swapped, thirds = item[30:] + item[:30], item[40:] + item[:20] + item[20:40]
    docs = spark.createDataFrame([(1, " ".join(other + swapped + other), 0), (2, " ".join(thirds + other), 0)], SCHEMA)
    found = find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id, r.start, round(r.similarity, 3)) for r in found) == [(1, 90, round(52 / 60, 3)), (2, 0, round(52 / 60, 3))]


def test_equals_a_comparison_of_all_windows(spark):
    rng = random.Random(12)
    shingles = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    items = [[f"w{rng.randint(0, 30)}" for _ in range(n)] for n in (5, 9, 20, 33, 60, 60)]
    rows = []
    for i in range(300):  # items cut up, put together anew and changed here and there
        body = list(rng.choice(items))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(body))
            body = body[at:] + body[:at]
        for _ in range(rng.randint(0, 4)):
            body[rng.randrange(len(body))] = "new"
        edge = [f"w{rng.randint(0, 30)}" for _ in range(rng.randint(0, 40))]
        rows.append((i, edge + body * rng.randint(1, 2) + edge[:7]))
    want = {}
    for i, text in rows:
        for k, item in enumerate(items):
            theirs, best = shingles(item), (0, 0, 0)
            for at in range(max(len(text) - len(item), 0) + 1):
                mine = shingles(text[at:at + len(item)])
                alike = (mine & theirs).total() / max((mine | theirs).total(), 1)
                best = max(best, (alike, sum(a == b for a, b in zip(text[at:at + len(item)], item, strict=False)), -at))
            if best[0] >= 0.75:
                want[i, k] = (-best[2], round(best[0], 6))
    docs = spark.createDataFrame([(i, " ".join(w), 0) for i, w in rows], SCHEMA)
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id BIGINT, text STRING")
    found = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id): (r.start, round(r.similarity, 6)) for r in found} == want and len(want) > 60
