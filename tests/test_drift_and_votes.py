"""Renamed tables, verified copies, weighed verdicts and stalled runs against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tableguard.operators import columns as COL
from tableguard.operators import tables as T
from tableguard.operators.journal_sql import STALLED_RUNS_SQL
from tableguard.sources.tables import SCHEMAS
from tableguard.streaming.alerts import read_stall_alerts, stall_alerts_stream, stalled_runs_job
from tests.compare import diff

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stalled_runs_match_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    problems = diff(stalled_runs_job(spark, path), STALLED_RUNS_SQL, path)
    assert not problems, "\n".join(problems)


def test_stalled_runs_with_late_events_and_a_restart(spark, tmp_path):
    event = lambda minute, kind, no=1, script=1: (NOW + dt.timedelta(minutes=minute), script, no, kind)
    source, root = str(tmp_path / "events"), str(tmp_path / "alerts")

    def alerts(rows):
        spark.createDataFrame(rows, SCHEMAS["run_events"]).coalesce(1).write.mode("append").parquet(source)
        stall_alerts_stream(spark.readStream.schema(SCHEMAS["run_events"]).parquet(source), root)
        return sorted((r.script_id, r.stalled_at.minute, r.stmt_no, r.n_finished) for r in read_stall_alerts(spark, root).collect())

    assert alerts([event(0, "started"), event(1, " Finished"), event(1, "started", 2), event(31, "started"), event(3, "started", 1, 2)]) == [
        (1, 31, 1, 0), (2, 3, 1, 0)]
    # The second attempt goes on after exactly 15 minutes, and the other script's end comes late.
    assert alerts([event(46, "started", 2), event(46, "started", 2), event(4, "failed", 1, 2), event(5, "noise", 1, 2)]) == [(1, 46, 2, 0)]
    assert alerts([event(46, "finished", 1)]) == []


def test_pairs_are_chosen_from_the_most_similar_down(spark):
    rng = random.Random(11)
    kinds = [(f"c{i}", rng.choice(["int", "string"])) for i in range(7)]
    names = {side: {f"{side}{i}": frozenset(rng.sample(kinds, rng.randint(3, 6))) for i in range(25)} for side in ("m", "x")}
    names["m"]["m25"] = names["x"]["x25"] = frozenset()
    repositories = spark.createDataFrame([(1, "r", "cat", "NS", "main", True, NOW)], SCHEMAS["repositories"])
    declared = spark.createDataFrame([(1, i, n, None, sorted(c)) for i, (n, c) in enumerate(names["m"].items())], SCHEMAS["declared_tables"])
    live = spark.createDataFrame([(5, NOW, "cat", "ns", n, False) for n in names["x"]], SCHEMAS["live_tables"])
    columns = spark.createDataFrame(
        [(5, n, i, c.upper(), t) for n, cs in names["x"].items() for i, (c, t) in enumerate(sorted(cs))], SCHEMAS["live_columns"])
    pairs = sorted((-len(a & b) / len(a | b), m, x) for m, a in names["m"].items() for x, b in names["x"].items() if a & b)
    want, used = [], set()
    for s, m, x in pairs:
        if -s >= 0.75 and not {m, x} & used:
            want.append((m, x, round(-s, 6)))
            used |= {m, x}
    got = COL.renamed_drift(repositories, declared, live, columns).collect()
    assert sorted((r.missing_table, r.extra_table, round(r.similarity, 6)) for r in got) == sorted(want) and len(want) > 5


def test_one_changed_row_shows_in_its_part_only(spark):
    rows = [(i, None if i % 4 else "a", float(i % 3)) for i in range(60)] + [(7, None, 1.0)] * 2
    table = spark.createDataFrame(rows, "id INT, name STRING, x DOUBLE")
    part = F.col("id") % 10
    other = lambda changed: {r.part for r in T.verify_copy(table, spark.createDataFrame(changed, table.schema).repartition(3), part).collect() if not r.same}
    assert other(rows[::-1]) == set()
    assert other(rows[1:]) == {0} and other([*rows, rows[5]]) == {5} and other(rows[:-1]) == {7}
    assert other([(i, n, x + (i == 23)) for i, n, x in rows]) == {3}
    assert other([(i, "" if i == 9 else n, x) for i, n, x in rows]) == {9}
    assert other([*rows[1:], (0, None, 0.0)]) == {0}
