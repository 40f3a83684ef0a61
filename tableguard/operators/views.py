"""Views and the tables they read, as migrations left them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.patterns import QUOTED_LITERAL
from tableguard.operators import scripts as S
from tableguard.operators.history import commit_times
from tableguard.session import cut_lineage

NAME = r"([^\s;,()]+)"
MAKES = r"(?i)^CREATE\s+(?:OR\s+REPLACE\s+)?(TABLE|VIEW)\s+(?:IF\s+NOT\s+EXISTS\s+)?" + NAME
REMOVES = r"(?i)^DROP\s+(?:TABLE|VIEW)\s+(?:IF\s+EXISTS\s+)?" + NAME
RENAMES = r"(?i)^ALTER\s+TABLE\s+" + NAME + r"\s+RENAME\s+TO\s+" + NAME
READS = r"(?i)\b(?:FROM|JOIN)\s+" + NAME


def plain_name(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "`", ""))


def sources_of(statement: Column) -> Column:
    """The names that a query reads, once each."""
    names = F.regexp_extract_all(F.regexp_replace(statement, QUOTED_LITERAL, "''"), F.lit(READS), F.lit(1))
    return F.array_distinct(F.transform(names, plain_name))


def last_states(files: DataFrame, commits: DataFrame) -> DataFrame:
    """`repo_id, name, state, sources` of every name that a migration made or removed.

    The last statement about it decides: `view`, with the names that it reads,
    `table` or `gone`.
    """
    stmt = F.col("statement")
    made = lambda pattern, group: plain_name(F.regexp_extract(stmt, pattern, group))
    event = lambda name, state, order=0: F.struct(name.alias("name"), state.alias("state"), F.lit(order).alias("order"))
    events = (
        F.when(stmt.rlike(MAKES), F.array(event(made(MAKES, 2), F.lower(F.regexp_extract(stmt, MAKES, 1)))))
        .when(stmt.rlike(REMOVES), F.array(event(made(REMOVES, 1), F.lit("gone"))))
        .when(stmt.rlike(RENAMES), F.array(event(made(RENAMES, 1), F.lit("gone")), event(made(RENAMES, 2), F.lit("table"), 1)))
    )
    rows = S.ddl_statements(files).join(commit_times(commits), "commit_id").select(
        "repo_id", "committed_at", "script_id", "stmt_no", "statement", F.explode(events).alias("e"))
    sources = F.when(F.col("e.state") == "view", sources_of(stmt))
    return rows.groupBy("repo_id", F.col("e.name").alias("name")).agg(F.max_by(
        F.struct(F.col("e.state").alias("state"), sources.alias("sources")),
        F.struct("committed_at", "script_id", "stmt_no", "e.order")).alias("last")).select("repo_id", "name", "last.*")


def broken_views(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Views that can no longer be read, each with the sources that are gone or broken themselves.

    A name that no migration ever touched exists. Breakage spreads from names
    that are gone to the views that read them, a round for each further view in
    between, and only the newly broken ones are looked up again. Views that
    only read each other have nothing to break them.
    """
    names = cut_lineage(last_states(files, commits))
    reads = cut_lineage(names.where("state = 'view'").select("repo_id", F.col("name").alias("view_name"), F.explode("sources").alias("source_name")))
    bad = names.where("state = 'gone'").select("repo_id", F.col("name").alias("source_name"), F.lit("gone").alias("source_state"))
    newest, found = bad, [bad]
    while not newest.isEmpty():
        hit = reads.join(newest.select("repo_id", "source_name"), ["repo_id", "source_name"]).select(
            "repo_id", F.col("view_name").alias("source_name"), F.lit("broken").alias("source_state")).distinct()
        newest = cut_lineage(hit.join(reduce(DataFrame.unionByName, found), ["repo_id", "source_name"], "left_anti"))
        found.append(newest)
    return reads.join(reduce(DataFrame.unionByName, found), ["repo_id", "source_name"]).select(
        "repo_id", "view_name", "source_name", "source_state")
