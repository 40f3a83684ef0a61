"""The whole pipeline on a small corpus, made up for the test, in which every stage has something to do."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8))) for _ in range(n))
    shared, item = "this line stands on every site there is", prose(30)
    texts = {i: f"{prose(80)}\n{shared}\n{prose(20)}" for i in range(12)}
    texts |= {20: "too short", 21: "again and " * 60, 22: None, 30: f"{prose(40)} {item} {prose(40)}", 32: prose(90)}
    texts |= {31: texts[30].replace(item, prose(30)), 33: texts[32] + " end", 34: texts[32]}
    docs = spark.createDataFrame(
        [(i, t, "en", f"site{i % 12}", len(t or "")) for i, t in texts.items()], "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {*range(12), 31, 32}
    for i in range(12):
        assert out[i].text == (texts[i] if i == 0 else texts[i].replace(f"{shared}\n", "")) and out[i].n_chars == len(out[i].text)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.token_ids == plain.encode(r.text, add_special_tokens=False).ids for r in out.values())
