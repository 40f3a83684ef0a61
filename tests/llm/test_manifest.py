"""Merkle roots and proofs against a plain tree in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tableguard.llm.manifest import fold, leaf_digest, proof_text, with_proofs


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root of a list of leaves, and for each leaf the neighbours on its way up."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, i in zip(proofs, at, strict=True):
            run = i - i % 8
            proof.append("".join(level[run:i] + level[i + 1:run + 8]))
        level, at = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "b": 8, "é": 1, "Z": 65}, {"a": 4700, "b": 513, None: 512}])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 10007, group, f"text {i}" if i % 5 else None) for group, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id BIGINT, lang STRING, text STRING").repartition(5)
    df = df.withColumn("leaf", leaf_digest(F.col("id"), F.col("text")))
    out = with_proofs(df, "lang", "id").withColumn("folded", fold(F.col("leaf"), F.col("proof"))).withColumn(
        "siblings", proof_text(F.col("proof"))).collect()

    trees, want = {}, {}
    for group in sizes:
        mine = sorted((i, digest(plain_field(i), plain_field(t))) for i, g, t in rows if g == group)
        trees[group] = (*plain_tree([leaf for _, leaf in mine]), [i for i, _ in mine])
    groups = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    root, upper = plain_tree([trees[g][0] for g in groups])
    for group, more in zip(groups, upper, strict=True):
        subroot, proofs, ids = trees[group]
        want |= {(group, i): (subroot, "".join(p + more)) for i, p in zip(ids, proofs, strict=True)}
    assert len(out) == len(rows)
    assert {(r.lang, r.id): (r.subroot, r.siblings) for r in out} == want
    assert {r.root for r in out} == {root} == {r.folded for r in out}


def test_a_changed_row_gives_another_root(spark):
    df = spark.createDataFrame([(i, "a", "x") for i in range(20)], "id INT, lang STRING, text STRING").withColumn(
        "leaf", leaf_digest(F.col("id"), F.col("text")))
    other = leaf_digest(F.col("id"), F.lit("y"))
    assert with_proofs(df, "lang", "id").where(fold(other, F.col("proof")) == F.col("root")).count() == 0


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(None, "a", "x"), (None, "a", "x"), (1, "a", "y"), (1, "a", "z"), (1, None, None)]
    df = spark.createDataFrame(rows, "id INT, tree STRING, root STRING").withColumn("leaf", leaf_digest(F.col("id"), F.col("root")))
    out = with_proofs(df, "tree", "id")
    assert out.columns == ["id", "tree", "root", "leaf", "subroot", "root_", "proof"]
    assert sorted(map(str, [r[:3] for r in out.collect()])) == sorted(map(str, rows))
    assert out.where(fold(F.col("leaf"), F.col("proof")) == F.col("root_")).count() == 5


def test_neighbouring_values_are_told_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None), ("1:a", ""), ("a", "")]
    df = spark.createDataFrame(rows, "a STRING, b STRING")
    assert df.select(leaf_digest(F.col("a"), F.col("b"))).distinct().count() == len(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "id INT, lang STRING, leaf STRING")
    assert with_proofs(df, "lang", "id").collect() == []
