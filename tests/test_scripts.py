"""Script analysis on hand-built scripts, including the awkward cases."""

from __future__ import annotations

import os

import pytest

from tableguard.operators import scripts as S
from tableguard.plans import jobs
from tableguard.sources.scripts import read_script_files

FILES_SCHEMA = "script_id BIGINT, repo_id BIGINT, commit_id STRING, text STRING"


def files(spark, *texts):
    return spark.createDataFrame([(i + 1, 1, f"c{i + 1}", t) for i, t in enumerate(texts)], FILES_SCHEMA)


def statements(spark, text):
    rows = S.split_statements(files(spark, text)).orderBy("stmt_no").collect()
    return [(r.statement, r.ambiguous) for r in rows]


def test_crlf_tabs_and_unterminated_tail(spark):
    got = statements(spark, "CREATE TABLE t (\r\n\tid INT\r\n);\r\n\r\n-- note\r\nINSERT INTO t VALUES (1)")
    assert got == [("CREATE TABLE t ( id INT );", False), ("INSERT INTO t VALUES (1)", False)]


def test_unicode_white_space_is_stripped(spark):
    got = statements(spark, "　 DROP TABLE t; \n")
    assert got == [("DROP TABLE t;", False)]


@pytest.mark.parametrize(
    "text, ambiguous",
    [
        ("INSERT INTO t VALUES (1, 'a;b');", False),
        ("INSERT INTO t VALUES (1, 'it''s -- fine');", False),
        ("SELECT 1; DROP TABLE t;", True),
        ("DROP TABLE t; -- note", True),
        ("/* x */ DROP TABLE t;", True),
    ],
)
def test_ambiguity(spark, text, ambiguous):
    assert statements(spark, text) == [(text, ambiguous)]


def ddl_rows(spark, *texts, verdicts=None):
    df = files(spark, *texts)
    v = None
    if verdicts is not None:
        v = spark.createDataFrame(verdicts, "script_id BIGINT, stmt_no INT, label STRING")
    return {(r.script_id, r.stmt_no): r for r in S.classify_ddl(S.ddl_statements(df), v).collect()}


def test_types_and_fallback_rule(spark):
    rows = ddl_rows(
        spark,
        "truncate table t;\nTRUNCATE t;\nALTER TABLE t DROP COLUMN c;\nCREATE OR REPLACE TABLE t AS SELECT 1;\n"
        "CREATE VIEW v AS SELECT 1;\nCREATEX TABLE t;\nMERGE INTO t USING s ON 1=1;",
    )
    got = {k[1]: (r.ddl_type, r.rule_class) for k, r in rows.items()}
    assert got == {
        1: ("TRUNCATE", "irreversible"),
        2: ("TRUNCATE", "irreversible"),
        3: ("ALTER", "irreversible"),
        4: ("CREATE", "irreversible"),
        5: ("CREATE", "reversible"),
    }


def test_verdicts_raise_but_never_lower(spark):
    rows = ddl_rows(
        spark,
        "DROP TABLE t;\nALTER TABLE t ADD COLUMN c INT;\nALTER TABLE t ADD COLUMN d INT;",
        verdicts=[
            (1, 1, "reversible"),
            (1, 2, " Irreversible "),
            (1, 3, '{"classification": "maybe"}'),
            (1, 3, None),
            (9, 1, "irreversible"),
        ],
    )
    assert rows[(1, 1)].classification == "irreversible"
    assert rows[(1, 2)].classification == "irreversible"
    assert rows[(1, 3)].classification == "reversible"
    assert rows[(1, 3)].n_verdicts == 2


def test_backup_plan_names(spark):
    stmts = S.split_statements(files(spark, "DROP TABLE IF EXISTS T;\nTRUNCATE t;\ntruncate table t;\nALTER TABLE `db`.x ADD COLUMN c INT;"))
    got = {(r.table_name, r.stmt_no) for r in S.plan_backups(stmts).collect()}
    assert got == {("t", 1), (None, 2), ("`db`.x", 4)}


def test_inverse_rules(spark):
    df = files(
        spark,
        "create table if not exists Orders(id INT);\nALTER TABLE t RENAME COLUMN a TO b;\n"
        "ALTER TABLE t ADD COLUMN (a INT, b INT);\nALTER VIEW v AS SELECT 1;\nCREATE VIEW v AS SELECT 1;\n"
        "ALTER TABLE t DROP COLUMN c;\nTRUNCATE TABLE t;\nDROP TABLE t;",
    )
    got = {r.stmt_no: r.rollback_sql for r in S.invert_ddl(S.ddl_statements(df)).collect()}
    assert got == {
        1: "DROP TABLE IF EXISTS Orders;",
        2: "ALTER TABLE t RENAME COLUMN b TO a;",
        3: "-- Unsupported ALTER operation on t",
        4: "-- Could not detect table name for ALTER",
        5: "-- Unsupported DDL type: CREATE",
        6: "-- DROP COLUMN detected on t: manual restore required",
        7: "-- Metadata not found for TRUNCATE: manual restore required",
        8: "-- Metadata not found for DROP: manual restore required",
    }


# Two tables of a made-up harbour; one is emptied and filled again, the other dropped.
HARBOUR = """CREATE TABLE berth_log (berth STRING, tonnes BIGINT) USING parquet;
INSERT INTO berth_log VALUES ('north; old', 120), ('east', 80);
CREATE TABLE tide_marks (height DOUBLE)
USING parquet;
TRUNCATE TABLE berth_log;
INSERT INTO berth_log SELECT 'west', 7;

DROP TABLE tide_marks;
"""


def test_script_jobs_stay_in_the_jvm(spark, sf_dir):
    from tableguard.plans import jobs

    for name in ("split_statements", "classify_ddl", "summarize_scripts", "assemble_rollback", "plan_backups"):
        plan = getattr(jobs, name)(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan, name
        assert "ArrowEvalPython" not in plan, name


def test_fingerprints_mask_literals_and_numbers(spark):
    df = files(spark, "INSERT INTO t VALUES (1, 'x');\ninsert into t values (22,  'yy');\nSELECT 1.5;")
    rows = S.statement_fingerprints(S.split_statements(df)).collect()
    assert rows[0].fingerprint == "insert into t values (?, ?);"
    assert rows[0].n_statements == 2 and rows[0].n_scripts == 1
    assert [r.rank for r in rows] == [1, 2]


def test_push_run_agrees_with_its_stages(spark, sf_dir, data_root):
    for folder in (sf_dir, os.path.join(data_root, "odd")):
        run = {r.script_id: (r.rollback_sql, r.route) for r in jobs.push_run(spark, folder).collect()}
        rollback = {r.script_id: r.rollback_sql for r in jobs.assemble_rollback(spark, folder).collect()}
        route = {r.script_id: r.route for r in jobs.route_changes(spark, folder).collect()}
        assert set(run) == set(rollback) == set(route)
        assert all(run[k] == (rollback[k], route[k]) for k in run)


def test_script_files_are_whole_and_an_absent_path_is_no_change(spark, tmp_path):
    (tmp_path / "one.sql").write_text("CREATE TABLE piers (id BIGINT);\nDROP TABLE docks;\n")
    found = S.split_statements(read_script_files(spark, str(tmp_path))).sort("stmt_no").collect()
    assert [r.statement for r in found] == ["CREATE TABLE piers (id BIGINT);", "DROP TABLE docks;"]
    assert S.split_statements(read_script_files(spark, str(tmp_path / "absent"))).count() == 0
