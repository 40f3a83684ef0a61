"""Duplicate and near-duplicate scripts against exhaustive pairwise checks."""

from __future__ import annotations

import itertools
import re

from tableguard.operators import scripts as S
from tableguard.operators import similarity as SIM
from tableguard.sources.tables import read_table


def statement_sets(mf):
    repos = {r.script_id: r.repo_id for r in mf.select("script_id", "repo_id").collect()}
    sets = {i: [] for i in repos}
    for r in S.split_statements(mf).sort("script_id", "stmt_no").collect():
        sets[r.script_id].append(r.statement)
    return sets, repos


def test_duplicate_scripts_exhaustive(spark, sf_dir):
    mf = read_table(spark, sf_dir, "migration_files")
    sets, repos = statement_sets(mf)
    groups = {}
    for sid, stmts in sets.items():
        if stmts:
            groups.setdefault("\n".join(stmts), []).append(sid)
    want = {
        (min(ids), len(ids), len({repos[i] for i in ids}), len(sets[ids[0]]), tuple(sorted(ids)))
        for ids in groups.values() if len(ids) >= 2
    }
    got = {(r.group_id, r.n_scripts, r.n_repos, r.n_statements, tuple(r.script_ids))
           for r in SIM.duplicate_scripts(mf).collect()}
    assert got == want


def test_near_duplicates_precision_and_recall(spark, sf_dir):
    mf = read_table(spark, sf_dir, "migration_files")
    sets, _ = statement_sets(mf)
    norm = {k: {re.sub(r"\s+", " ", s).strip() for s in v} for k, v in sets.items()}
    norm = {k: v for k, v in norm.items() if len(v) >= 3}
    exact = {}
    for a, b in itertools.combinations(sorted(norm), 2):
        j = len(norm[a] & norm[b]) / len(norm[a] | norm[b])
        if j >= 0.8:
            exact[(a, b)] = j
    got = {(r.script_a, r.script_b): r.jaccard for r in SIM.near_duplicate_scripts(mf).collect()}
    assert all(j >= 0.8 for j in got.values())
    assert all(abs(got[p] - exact[p]) < 1e-9 for p in got)
    strong = [p for p, j in exact.items() if j >= 0.9]
    found = sum(1 for p in strong if p in got)
    assert found >= 0.95 * len(strong)


def brute_force_pairs(texts, threshold=0.8):
    norm = {k: {re.sub(r"\s+", " ", s).strip() for s in v.rstrip("; \n").split(";\n")} for k, v in texts.items()}
    norm = {k: v for k, v in norm.items() if len(v) >= 3}
    out = {}
    for a, b in itertools.combinations(sorted(norm), 2):
        j = len(norm[a] & norm[b]) / len(norm[a] | norm[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_expand_group_pairs_matches_all_pairs(spark):
    members = spark.createDataFrame(
        [("g1", i) for i in range(37)] + [("g2", 100 + i) for i in range(5)] + [("g3", 200)], "g string, id bigint"
    )
    gp = spark.createDataFrame([("g1", "g1", 1.0), ("g1", "g2", 0.5), ("g3", "g3", 1.0)], "ga string, gb string, w double")
    got = sorted((r.x, r.y, r.w) for r in SIM.expand_group_pairs(gp, members, block_rows=4).collect())
    g1, g2 = range(37), range(100, 105)
    want = sorted([(x, y, 1.0) for x, y in itertools.combinations(g1, 2)] + [(x, y, 0.5) for x in g1 for y in g2])
    assert got == want


def test_near_duplicates_with_a_hot_copy_group(spark):
    # Made-up scripts: one template copied many times, variants of it with one
    # extra statement, a variant with a different case, and unrelated scripts.
    base = "\n".join(f"ALTER TABLE t{i} ADD COLUMN c{i} INT;" for i in range(5))
    texts = {i: base for i in range(1, 41)}
    texts.update({100 + i: base + f"\nDROP TABLE extra{i};" for i in range(12)})
    texts[200] = base.lower()
    texts.update({300 + i: f"CREATE TABLE u{i} (a INT);\nCREATE TABLE v{i} (a INT);\nDROP TABLE w{i};" for i in range(6)})
    texts[400] = "-- only a comment\n"
    texts[401] = "ALTER TABLE t0 ADD COLUMN c0 INT;\nALTER TABLE t1 ADD COLUMN c1 INT;"
    mf = spark.createDataFrame(
        [(k, 1, v) for k, v in texts.items()] + [(1, 1, base), (100, 1, texts[100])],
        "script_id bigint, repo_id bigint, text string",
    )
    want = brute_force_pairs(texts)
    got = {(r.script_a, r.script_b): r.jaccard for r in SIM.near_duplicate_scripts(mf, block_rows=4).collect()}
    assert len(got) == len(SIM.near_duplicate_scripts(mf, block_rows=4).collect())
    assert set(got) == set(want)
    assert all(abs(got[p] - want[p]) < 1e-9 for p in got)
