"""Rehearsing migrations on the names a catalog lists, before they run."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableguard.functions import patterns as P
from tableguard.operators import scripts as S
from tableguard.operators.audit import status_of_scripts
from tableguard.operators.history import commit_times
from tableguard.operators.inventory import live_by_repository
from tableguard.operators.ordering import row_numbers
from tableguard.operators.views import plain_name
from tableguard.session import written

if TYPE_CHECKING:
    import pyarrow as pa

BLOCK = 1000  # scripts of a repository that are run one after the other in one task
OUTCOME = "repo_id BIGINT, block BIGINT, name STRING, leaves BOOLEAN, script_id BIGINT, stmt_no INT, taken BOOLEAN"
CREATES = r"(?i)^CREATE\s+(OR\s+REPLACE\s+)?TABLE\s+(IF\s+NOT\s+EXISTS\s+)?" + P.NAME
DROPS = r"(?i)^DROP\s+TABLE\s+(IF\s+EXISTS\s+)?" + P.NAME
CHANGES = r"(?i)^(?:ALTER|TRUNCATE)\s+TABLE\s+" + P.NAME


def touched_tables(stmt: Column) -> Column:
    """The tables a statement touches: whether each must exist before (NULL: either way) and exists after (NULL: as before).

    NULL for statements that touch none, or one of another namespace.
    """
    part = lambda pattern, group: F.regexp_extract(stmt, pattern, group)
    touch = lambda name, needs, leaves: F.struct(
        plain_name(name).alias("name"), needs.cast("boolean").alias("needs"), F.lit(leaves).cast("boolean").alias("leaves"))
    yes, no = F.lit(True), F.lit(False)
    touches = (
        F.when(stmt.rlike(CREATES), F.array(touch(part(CREATES, 3), F.when((part(CREATES, 1) == "") & (part(CREATES, 2) == ""), no), True)))
        .when(stmt.rlike(DROPS), F.array(touch(part(DROPS, 2), F.when(part(DROPS, 1) == "", yes), False)))
        .when(stmt.rlike(P.TABLE_RENAME), F.array(touch(part(P.TABLE_RENAME, 1), yes, False), touch(part(P.TABLE_RENAME, 2), no, True)))
        .when(stmt.rlike(CHANGES), F.array(touch(part(CHANGES, 1), yes, None)))
        .when(stmt.rlike(P.WRITTEN_TABLE), F.array(touch(part(P.WRITTEN_TABLE, 1), yes, None)))
    )
    return F.when(~F.exists(touches, lambda t: t["name"].contains(".")), touches)


def run_block(touches: pa.Table) -> pa.Table:
    """Run the scripts of one block in order, from the tables that `exists` says there are.

    Returns where scripts stop, and each table that the block makes or removes.
    """
    import pyarrow as pa

    schema = pa.schema({"repo_id": pa.int64(), "block": pa.int64(), "name": pa.string(), "leaves": pa.bool_(),
                        "script_id": pa.int64(), "stmt_no": pa.int32(), "taken": pa.bool_()})
    rows = touches.sort_by([("nth", "ascending"), ("stmt_no", "ascending")]).to_pylist()
    exists, left, stops = {t["name"]: t["exists"] for t in rows}, {}, []
    for _, script in groupby(rows, itemgetter("nth")):
        for _, statement in groupby(script, itemgetter("stmt_no")):
            touched = [*statement]
            wrong = [(exists[t["name"]], t["name"], t) for t in touched if t["needs"] is not None and t["needs"] != exists[t["name"]]]
            if wrong:
                taken, name, t = min(wrong, key=itemgetter(0, 1))
                stops.append({"name": name, "script_id": t["script_id"], "stmt_no": t["stmt_no"], "taken": taken})
                break
            made = {t["name"]: t["leaves"] for t in touched if t["leaves"] is not None}
            left |= made
            exists |= made
    block = {"repo_id": rows[0]["repo_id"], "block": rows[0]["block"]}
    found = [block | s for s in stops] + [block | {"name": n, "leaves": e} for n, e in left.items()]
    return pa.Table.from_pylist(found, schema)


def first_failures(statements: DataFrame, live: DataFrame) -> DataFrame:
    """Where scripts would stop if all ran in order: `script_id, repo_id, stmt_no, reason, table_name`.

    `statements` holds `repo_id, committed_at, script_id, stmt_no, statement`,
    `live` the `repo_id, table_name` there are now. A statement fails when a
    table it needs is missing or one it makes exists. That ends its script, whose
    later statements then change nothing for others. A repository's scripts are
    cut into blocks, which run side by side, at first on the tables
    there are now. Each round then hands the tables that blocks leave to those after them,
    until no block finds other tables than before.
    """
    touches = written(statements.select("repo_id", "committed_at", "script_id", "stmt_no", F.explode(touched_tables(F.col("statement"))).alias("t")).select(
        "repo_id", "committed_at", "script_id", "stmt_no", "t.*"))
    scripts = touches.select("repo_id", "committed_at", "script_id").distinct()
    order = row_numbers(scripts, ["repo_id"], ["committed_at", "script_id"], "nth").withColumn("block", F.floor((F.col("nth") - 1) / BLOCK))
    touches = written(touches.join(order.drop("committed_at"), ["repo_id", "script_id"]).drop("committed_at"))
    listed = live.select("repo_id", F.col("table_name").alias("name"), F.lit(True).alias("listed")).distinct()
    start = touches.select("repo_id", "block", "name").distinct().join(listed, ["repo_id", "name"], "left")
    start = written(start.withColumn("listed", F.coalesce("listed", F.lit(False))).withColumn("exists", F.col("listed")))
    before = Window.partitionBy("repo_id", "name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    key = ["repo_id", "block", "name"]
    while True:
        found = written(touches.join(start.select(*key, "exists"), key).groupBy("repo_id", "block").applyInArrow(run_block, OUTCOME))
        now = F.coalesce(F.last("leaves", ignorenulls=True).over(before), "listed")
        start = written(start.join(found.where("script_id is null").select(*key, "leaves"), key, "left").select(
            *key, "listed", now.alias("exists"), (now != F.col("exists")).alias("new")))
        if start.where("new").isEmpty():
            return found.where("script_id is not null").select(
                "script_id", "repo_id", "stmt_no", F.when(F.col("taken"), "EXISTS").otherwise("MISSING").alias("reason"), F.col("name").alias("table_name"))


def rehearse_pending(repositories: DataFrame, files: DataFrame, commits: DataFrame, audit: DataFrame, live: DataFrame) -> DataFrame:
    """Pending scripts that would stop halfway on the tables of their repository's latest listing.

    Ambiguous scripts are left out, as execution refuses them whole, and so are
    repositories that were never listed.
    """
    tables = written(live_by_repository(repositories, live))
    overview = written(S.script_overview(files))
    pending = status_of_scripts(overview, commits, audit).where("status = 'PENDING'").select("commit_id")
    scripts = written(overview.where("not ambiguous").select("script_id", "repo_id", "commit_id").join(
        pending, "commit_id").join(commit_times(commits), "commit_id").join(tables, "repo_id", "left_semi"))
    # Only the texts of these scripts are split into statements again.
    texts = S.spread(files).join(scripts.select("script_id"), "script_id", "left_semi")
    statements = S.file_statements(texts, keep=()).dropDuplicates(["script_id", "stmt_no"]).join(scripts, "script_id")
    return first_failures(statements, tables)
