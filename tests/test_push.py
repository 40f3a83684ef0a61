"""One push changes a database: its scripts run and missing tables appear, or a revert brings tables back."""

from __future__ import annotations

import datetime as dt

from tableguard.operators import tables as T
from tableguard.plans import jobs
from tableguard.plans.push import carry_out

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
FIRST, REVERT, BAD = "a" * 40, "b" * 40, "c" * 40


def test_changes_in_a_checkout_and_where_there_are_none(spark, tmp_path):
    (tmp_path / "one.sql").write_text("DROP TABLE a;\n-- a remark\nSELECT 1;\n")
    found = jobs.detect_script_changes(spark, str(tmp_path), FIRST).collect()
    assert [(r.commit_id, r.n_statements, r.n_ddl, r.is_drop) for r in found] == [(FIRST, 2, 1, True)]
    assert jobs.detect_script_changes(spark, str(tmp_path / "absent")).collect() == []
    assert jobs.detect_changes(spark, str(tmp_path / "absent")).collect() == []
