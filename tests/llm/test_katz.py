"""The language model against a plain one, and its probabilities against one."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableguard.llm import katz
from tableguard.llm.katz import score_documents

SCHEMA = "doc_id BIGINT, text STRING, train INT"


def scored(spark, tmp_path, rows, name="m"):
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    out = score_documents(df, F.col("doc_id") >= 1000, str(tmp_path / name)).collect()
    return {r.doc_id: r for r in out}, out


def plain_model(texts):
    """The chance of a word behind another, `None` being a word never met, by plain counting."""
    words, pairs = Counter(), Counter()
    for text in texts:
        tokens = [*text.split(), "END"]
        words.update(tokens)
        pairs.update(zip(["START", *tokens], tokens, strict=False))

    def left(counts):
        met = Counter(counts.values())
        high = 6 * met[6] / max(met[1], 1)
        rest = {}
        for r in range(1, 6):
            rate = ((r + 1) * met[r + 1] / (r * met[r]) - high) / (1 - high) if met[r] and high < 1 else 0
            rest[r] = r * rate if 0 < rate < 1 else r - 0.5
        return {x: rest.get(c, c) for x, c in counts.items()}

    single, double = left(words), left(pairs)
    whole = words.total() if words.total() - sum(single.values()) >= 0.5 else sum(single.values()) + 0.5
    chance = {w: x / whole for w, x in single.items()}
    chance[None] = 1 - sum(chance.values())

    def behind(before, word):
        known = {w: x for (b, w), x in double.items() if b == before}
        if not known:
            return chance.get(word, chance[None])
        n = sum(c for (b, _), c in pairs.items() if b == before)
        n = n if n - sum(known.values()) >= 0.25 else sum(known.values()) + 0.5
        if word in known:
            return known[word] / n
        return (1 - sum(known.values()) / n) / (1 - sum(chance[w] for w in known)) * chance.get(word, chance[None])

    return behind, list(chance)


def test_scores_equal_a_plain_model_whose_chances_sum_to_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(katz, "PART_TOKENS", 300)
    rng = random.Random(2)
    text = lambda words: " ".join(rng.choice(words) for _ in range(rng.randint(0, 30)))
    rows = [(i, text("aaaabbbcccddefgh" + "ijklmnopq" * (i % 9 == 0))) for i in range(150)] + [(1000 + i, text("abcdefghijkxyz")) for i in range(40)]
    behind, words = plain_model([t for i, t in rows if i < 1000])
    for before in ["START", *words]:
        assert sum(behind(before, w) for w in words) == pytest.approx(1)
    got, _ = scored(spark, tmp_path, rows)
    for i, t in rows:
        tokens = [*t.split(), "END"]
        assert got[i].score == pytest.approx(sum(math.log10(behind(b, w)) for b, w in zip(["START", *tokens], tokens, strict=False)))


def test_base_score_and_counts(spark, tmp_path):
    rows = [(1, "A b a"), (2, None), (3, ""), (None, "a"), (1000, "a x"), (1000, "a x")]
    got, out = scored(spark, tmp_path, rows)
    count, n, v = {"a": 3, "b": 1, "end": 4}, 8, 3
    plain = lambda ws: sum(math.log10((count.get(w, 0) + 1) / (n + v + 1)) for w in ws)
    assert len(out) == 6 and all(r.train_tokens == n for r in out)
    for i, ws in {1: ["a", "b", "a", "end"], 2: ["end"], 3: ["end"], None: ["a", "end"], 1000: ["a", "x", "end"]}.items():
        assert got[i].base_score == pytest.approx(plain(ws))
        assert got[i].n_tokens == len(ws) and got[i].n_known == sum(w in count for w in ws)
        assert got[i].held_out == (i == 1000)


def test_word_order_is_learnt(spark, tmp_path):
    rng = random.Random(8)
    sentence = lambda: " ".join(rng.choice(["the cat sat", "a dog ran", "one bird flew"]) for _ in range(8))
    rows = [(i, sentence()) for i in range(200)]
    held = [sentence() for _ in range(20)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in held]
    got, _ = scored(spark, tmp_path, rows + [(1000 + i, t) for i, t in enumerate(held)] + [(2000 + i, t) for i, t in enumerate(mixed)])
    assert all(got[1000 + i].score > got[2000 + i].score + 3 for i in range(20))
    assert all(got[1000 + i].score > got[1000 + i].base_score for i in range(20))


def test_empty_table(spark, tmp_path):
    assert scored(spark, tmp_path, [])[1] == []
