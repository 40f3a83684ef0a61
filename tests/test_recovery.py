"""Recovery plans, gates at run time, long histories and views on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from tableguard.operators import audit as AU
from tableguard.operators.chains import greatest_ahead, on_chains
from tableguard.operators.recovery import point_in_time_recovery, thin_backups
from tableguard.operators.views import broken_views
from tableguard.plans.restore import restore_impact
from tableguard.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def stamp(t: dt.datetime) -> str:
    return t.strftime("%Y%m%d_%H%M%S")


def commits(spark, parents: dict, repo=1):
    rows = [(c, repo, p, "a", "m", at(i), at(i), "main") for i, (c, p) in enumerate(parents.items())]
    return spark.createDataFrame(rows, SCHEMAS["git_commits"])


def scripts(spark, texts: list[str]):
    rows = [(i, 1, f"c{i}", "p", t, len(t), T0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMAS["migration_files"]), commits(spark, {f"c{i}": None for i in range(len(texts))})


def log(spark, rows):
    return spark.createDataFrame([(t, c, s, "EXECUTE", status) for t, c, s, status in rows], SCHEMAS["ddl_audit_log"])


def test_chains_against_a_plain_walk(spark):
    rng = random.Random(3)
    parent = {i: rng.choice([None, rng.randrange(i), i - 1, i - 1, i - 1]) if i else None for i in range(120)}
    value = {i: rng.choice([None, rng.randint(0, 50)]) for i in parent}
    links = spark.createDataFrame([(i, p, value[i]) for i, p in parent.items()], "node INT, ptr INT, value INT")

    def above(i):
        while (i := parent[i]) is not None:
            yield i

    want = {i: max((value[a] for a in above(i) if value[a] is not None), default=None) for i in parent if parent[i] is not None}
    assert {r.node: r.greatest for r in greatest_ahead(links).collect()} == want
    starts = [17, 90, 119]
    passed = {r.node for r in on_chains(links, spark.createDataFrame([(s,) for s in starts], "node INT")).collect()}
    assert passed == {*starts, *(a for s in starts for a in above(s))}


def test_a_circle_of_links_is_an_error(spark):
    links = spark.createDataFrame([(1, 2, 0), (2, 3, 0), (3, 1, 0)], "node INT, ptr INT, value INT")
    for follow in (greatest_ahead, lambda x: on_chains(x, x)):
        with pytest.raises(ValueError, match="cycle"):
            follow(links)


def test_runs_behind_a_long_history(spark):
    n = 700
    history = commits(spark, {f"c{i:04}": f"c{i - 1:04}" if i else "unknown" for i in range(n)})
    runs = [(at(0), "c0000", "s", "SUCCESS"), (at(5), "c0000", "t", "FAILED"), (at(4), f"c{n - 1:04}", "s", "SUCCESS"),
            (at(5), "c0300", "s", "SUCCESS"), (at(1), "elsewhere", "s", "SUCCESS")]
    got = AU.out_of_order_runs(log(spark, runs), history).collect()
    assert [(r.commit_id, r.blocking_commit_id) for r in got] == [(f"c{n - 1:04}", "c0300")]  # of equal times the greater id


def test_recovery_steps(spark):
    manifest = spark.createDataFrame([
        ("x", "s", name, f"{name}_{k}", stamp(at(h)), "c0", 1) for k, (name, h) in enumerate([("T", 1), ("t", 3), ("T", 9), ("u", 8)])
    ], SCHEMAS["backup_manifest"])
    rows = [(at(2), "c0", "DELETE FROM t", "SUCCESS"), (at(3), "c0", "INSERT INTO T VALUES (1)", "success "), (at(4), "c0", "DROP TABLE t", "FAILED"),
            (at(5), "c0", "ALTER TABLE t ADD COLUMN a INT", "SUCCESS"), (at(6), "c0", "DELETE FROM other", "SUCCESS"),
            (at(7), "c0", "TRUNCATE TABLE t", "SUCCESS"), (at(7.5), "c0", "DELETE FROM t", "SUCCESS")]
    out = point_in_time_recovery(manifest, log(spark, rows), commits(spark, {"c0": None}), at(7)).orderBy("step").collect()
    assert [(r.table_name, r.step, r.backup_table, r.statement) for r in out] == [
        ("t", 0, "t_1", None), ("t", 1, None, "INSERT INTO T VALUES (1)"), ("t", 2, None, "ALTER TABLE t ADD COLUMN a INT"),
        ("t", 3, None, "TRUNCATE TABLE t")]


def test_no_smaller_set_of_backups_recovers_as_much(spark):
    rng = random.Random(9)
    tables = {f"t{k}": sorted(rng.sample(range(120), rng.randint(1, 9))) for k in range(30)}
    rows = [("x", "s", t, f"{t}_{d:03}", stamp(at(24 * d)), "c", 1) for t, days in tables.items() for d in days]
    rows += [("x", "s", "t0", "t0_z", rows[0][4], "c", 1), rows[3], ("x", "s", "t0", "bad", "20269999_000000", "c", 1)]
    out = thin_backups(spark.createDataFrame(rows, SCHEMAS["backup_manifest"]), max_replay_days=10).collect()
    covered = lambda days: {2 * d + x for d in days for x in range(21)}  # in half days, so that touching is not overlapping
    for t, days in tables.items():
        kept = tuple(sorted({(r.backup_time.replace(tzinfo=None) - T0.replace(tzinfo=None)).days for r in out if r.original_table == t and r.keep}))
        whole = covered(days)
        best = next(found for n in range(1, len(days) + 1) if (found := [c for c in combinations(days, n) if covered(c) == whole]))
        assert kept == max(best)
    assert {r.backup_table for r in out if r.original_table == "t0" and r.backup_time == out[0].backup_time and r.keep} <= {"t0_z"}


@pytest.mark.parametrize(("asked", "decided", "decision", "status"), [
    (1, 2, "approved", None), (1, 6, "approved", "TIMED_OUT"), (6, 7, "approved", "NOT_REQUESTED"), (1, 2, "rejected", "REJECTED")])
def test_the_gate_is_judged_as_it_stood(spark, asked, decided, decision, status):
    files, _ = scripts(spark, ["DROP TABLE t;\nINSERT INTO u VALUES (1);"])
    approvals = spark.createDataFrame([(1, 0, "c0", at(asked), at(decided), "a", decision)], SCHEMAS["approvals"])
    runs = log(spark, [(at(5), "c0", "DROP  TABLE t;", "SUCCESS"), (at(8), "c0", "DROP TABLE t;", "SUCCESS")])
    out = AU.unapproved_executions(files, spark.createDataFrame([], SCHEMAS["ddl_verdicts"]), approvals, runs).collect()
    assert [(r.n_run, r.gate_at_run) for r in out] == ([(1, status)] if status else [])


def test_breakage_spreads_through_views(spark):
    files, history = scripts(spark, [
        "CREATE TABLE a (i INT);\nCREATE TABLE b (i INT);",
        "CREATE VIEW v1 AS SELECT * FROM `A` JOIN b ON true WHERE x = ' FROM gone ';\nCREATE VIEW v2 AS SELECT 1 FROM v1 JOIN (SELECT 1 FROM never_made);",
        "CREATE VIEW p AS SELECT 1 FROM q;\nCREATE VIEW q AS SELECT 1 FROM p;\nCREATE VIEW v3 AS SELECT 1 FROM v2 JOIN a;",
        "ALTER TABLE a RENAME TO a2;\nDROP TABLE IF EXISTS gone;\nCREATE VIEW fixed AS SELECT 1 FROM a;",
        "CREATE OR REPLACE VIEW fixed AS SELECT 1 FROM a2;",
    ])
    assert {tuple(r)[1:] for r in broken_views(files, history).collect()} == {
        ("v1", "a", "gone"), ("v2", "v1", "broken"), ("v3", "v2", "broken"), ("v3", "a", "gone")}


def test_discarded_rows_are_followed_from_table_to_table(spark):
    rng = random.Random(14)
    first, revert = "a" * 40, "b" * 40
    history = spark.createDataFrame([
        (first, 1, None, "a", "m", at(0), at(0), "main"), ("other", 2, None, "a", "m", at(0), at(0), "main"),
        (revert, 1, first, "a", f'Revert "m"\n\nThis reverts commit {first}.', at(90), at(90), "main")], SCHEMAS["git_commits"])
    manifest = spark.createDataFrame([("x", "s", name, f"{name}_b", stamp(at(10)), first, 1) for name in ("T0", "t5")], SCHEMAS["backup_manifest"])
    forms = ["INSERT INTO {t} SELECT * FROM {s}", "insert overwrite table {t} SELECT 1 FROM x JOIN {s} ON ' from t9'", "MERGE INTO {t} USING {s} ON true",
             "CREATE OR REPLACE TABLE {t} AS SELECT * FROM ({s}), {s}", "CREATE TABLE IF NOT EXISTS {t} AS SELECT * FROM {s}", "DELETE FROM {t}"]
    moves = [(rng.randint(5, 95), f"t{rng.randrange(12)}", f"t{rng.randrange(12)}", rng.choice(forms), rng.choice([first, first, "other"])) for _ in range(220)]
    rows = [(at(h), c, form.format(t=t, s=s), "SUCCESS") for h, t, s, form, c in moves]
    want = {}
    for restored in ("t0", "t5"):
        reached = {restored: -1}
        for h in range(10, 91):
            new = {t for m, t, s, form, c in moves if m == h and c == first and form != forms[5] and form != forms[3] and reached.get(s, 99) < h}
            for t in new:
                reached.setdefault(t, h)
        want |= {(restored, t): at(h) for t, h in reached.items() if h >= 0}
    out = restore_impact(history, manifest, log(spark, rows)).collect()
    assert {(r.restored_table.lower(), r.affected_table): r.first_at.replace(tzinfo=dt.timezone.utc) for r in out} == want and len(want) > 8
