"""Replaying each table's DDL history to derive its current columns.

Statements are turned into column events inside each row (parsed with
built-in regex functions) and table renames are resolved by the rename walk.
A table's state starts at its last full reset (CREATE, CREATE OR REPLACE or
DROP, or a CREATE IF NOT EXISTS of an absent table), found by aggregation;
each column is then followed through later column renames and drops by the
same walk. No step gathers a table's history, so a table changed by a large
share of all statements is spread like any other, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions import patterns as P
from tableguard.operators import history as H
from tableguard.operators import inventory as I
from tableguard.operators import scripts as S
from tableguard.operators.chains import follow_to_end
from tableguard.operators.ordering import running_last
from tableguard.session import cut_lineage

# A parenthesised list that may hold one level of nested parentheses, e.g. DECIMAL(10,2).
PAREN_LIST = r"\(((?:[^()]|\([^()]*\))*)\)"
CREATE_COLUMNS = (
    r"(?i)^CREATE\s+(?:OR\s+REPLACE\s+)?TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?[^\s;(]+\s*" + PAREN_LIST
)
ADD_COLUMNS_LIST = r"(?i)^ALTER\s+TABLE\s+\S+\s+ADD\s+COLUMNS?\s*" + PAREN_LIST
ADD_COLUMN_ONE = r"(?i)^ALTER\s+TABLE\s+\S+\s+ADD\s+COLUMNS?\s+([^;]+?)\s*;?$"
DROP_COLUMNS = r"(?i)^ALTER\s+TABLE\s+\S+\s+DROP\s+COLUMNS?\s+(?:IF\s+EXISTS\s+)?(?:\(([^)]*)\)|([^\s;(]+))"
CONSTRAINT = r"(?i)^(PRIMARY|FOREIGN|CONSTRAINT|UNIQUE|CHECK)\b"

COLUMN_TYPE = "array<struct<name:string,type:string>>"


def _unquote(c: Column) -> Column:
    return F.regexp_replace(F.trim(c), "`", "")


def parse_columns(body: Column) -> Column:
    """`name TYPE, ...` (commas inside parentheses kept) as `array<struct<name,type>>`."""
    defs = F.filter(F.transform(F.split(body, r",(?![^()]*\))"), lambda d: F.trim(d)), lambda d: (d != "") & ~d.rlike(CONSTRAINT))
    return F.transform(
        defs,
        lambda d: F.struct(
            _unquote(F.regexp_extract(d, r"^(\S+)", 1)).alias("name"),
            F.upper(F.regexp_extract(d, r"^\S+\s+([A-Za-z_]+(?:\s*\([^)]*\))?)", 1)).alias("type"),
        ),
    )


def column_event(stmt: Column, ddl_type: Column) -> Column:
    """The change a statement makes to its table's columns."""
    create_body = F.regexp_extract(stmt, CREATE_COLUMNS, 1)
    has_list = stmt.rlike(CREATE_COLUMNS)
    kind = (
        F.when(stmt.rlike(P.TABLE_RENAME), F.lit("rename_table"))
        .when(stmt.rlike(P.CREATE_OR_REPLACE_STMT), F.lit("replace"))
        .when(ddl_type == "CREATE", F.lit("create"))
        .when(stmt.rlike(r"(?i)^ALTER\s+TABLE\s+\S+\s+ADD\s+COLUMNS?\b"), F.lit("add"))
        .when(stmt.rlike(P.RENAME_COLUMN), F.lit("rename_col"))
        .when(stmt.rlike(P.DROP_COLUMN_STMT), F.lit("drop_col"))
        .when(ddl_type == "DROP", F.lit("drop"))
        .otherwise(F.lit("other"))
    )
    added = F.when(stmt.rlike(ADD_COLUMNS_LIST), parse_columns(F.regexp_extract(stmt, ADD_COLUMNS_LIST, 1))).otherwise(
        parse_columns(F.regexp_extract(stmt, ADD_COLUMN_ONE, 1))
    )
    dropped = F.transform(
        F.split(
            F.when(F.regexp_extract(stmt, DROP_COLUMNS, 1) != "", F.regexp_extract(stmt, DROP_COLUMNS, 1)).otherwise(
                F.regexp_extract(stmt, DROP_COLUMNS, 2)
            ),
            ",",
        ),
        lambda c: F.lower(_unquote(c)),
    )
    cols = (
        F.when(kind.isin("create", "replace"), F.when(has_list, parse_columns(create_body)))
        .when(kind == "add", added)
    )
    return F.struct(
        kind.alias("kind"),
        cols.isNotNull().alias("known"),
        F.coalesce(cols.cast(COLUMN_TYPE), F.array().cast(COLUMN_TYPE)).alias("cols"),
        F.when(kind == "rename_col", F.lower(_unquote(F.regexp_extract(stmt, P.RENAME_COLUMN, 2)))).alias("a"),
        F.when(kind == "rename_col", _unquote(F.regexp_extract(stmt, P.RENAME_COLUMN, 3))).alias("b"),
        F.coalesce(F.when(kind == "drop_col", dropped), F.array().cast("array<string>")).alias("names"),
        stmt.rlike(r"(?i)^CREATE\s+TABLE\s+IF\s+NOT\s+EXISTS\b").alias("ine"),
    )


def _normalised(cols: Column) -> Column:
    return F.transform(cols, lambda c: F.struct(
        F.lower(F.trim(c["name"])).alias("name"), F.upper(F.regexp_replace(c["type"], r"\s+", "")).alias("type")
    ))


def _column_key(column: Column) -> Column:
    """A column of a table as one lookup key: (table, lower-cased column)."""
    return F.struct(F.col("table_name").alias("tbl"), column.alias("col"))


def _start_state(keyed: DataFrame) -> DataFrame:
    """Per table: its event count and the point its current state starts from.

    A CREATE (without IF NOT EXISTS), CREATE OR REPLACE or DROP sets the whole
    state; after a DROP, or with no such statement at all, the first later
    CREATE IF NOT EXISTS does. `start_k` is NULL when nothing ever set the
    state; the table then starts absent, with known, empty columns.
    """
    table = ["repo_id", "table_name"]
    kind = F.col("e.kind")
    definite = kind.isin("replace", "drop") | ((kind == "create") & ~F.col("e.ine"))
    last = keyed.groupBy(*table).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max(F.when(definite, F.col("k"))).alias("r_k"),
        F.max_by(F.col("e"), F.when(definite, F.col("k"))).alias("r_e"),
    )
    ine = keyed.join(last.select(*table, "r_k", F.col("r_e.kind").alias("r_kind")), table).where(
        (kind == "create") & F.col("e.ine") & (F.col("r_k").isNull() | ((F.col("r_kind") == "drop") & (F.col("k") > F.col("r_k"))))
    ).groupBy(*table).agg(F.min("k").alias("i_k"), F.min_by(F.col("e"), F.col("k")).alias("i_e"))
    st = last.join(ine, table, "left")
    r_sets = F.col("r_k").isNotNull() & (F.col("r_e.kind") != "drop")
    i_sets = F.col("i_k").isNotNull()
    empty = F.array().cast(COLUMN_TYPE)
    return st.select(
        *table, "n_events",
        F.when(r_sets, F.col("r_k")).when(i_sets, F.col("i_k")).otherwise(F.col("r_k")).alias("start_k"),
        (r_sets | i_sets).alias("exists"),
        F.when(r_sets, F.col("r_e.known")).when(i_sets, F.col("i_e.known")).otherwise(F.lit(True)).alias("known"),
        F.when(r_sets, F.col("r_e.cols")).when(i_sets, F.col("i_e.cols")).otherwise(empty).alias("cols"),
    )


def replay_tables(keyed: DataFrame) -> DataFrame:
    """Per table `(repo_id, table_name, k, e)`: event count, whether it exists,
    and its columns (NULL when created from a query).

    Every column, whether listed where the state starts or added later, is
    followed through the table's later RENAME COLUMN and DROP COLUMN
    statements by the rename walk (an as-of lookup for the first change of
    its name, then pointer doubling along the chain), so no table's history
    is gathered in one place however long it is. Survivors keep their
    position: start columns first, then added ones in commit order.
    """
    table = ["repo_id", "table_name"]
    start = _start_state(keyed)
    after = keyed.join(start.select(*table, "start_k"), table).where(
        F.col("start_k").isNull() | (F.col("k") > F.col("start_k"))
    )
    born_at_start = start.select(
        *table, F.struct(F.col("start_k").alias("k"), F.lit(-1).alias("j")).alias("t"), F.posexplode("cols").alias("i", "c")
    )
    born_later = after.where(F.col("e.kind") == "add").select(
        *table, F.struct(F.col("k").alias("k"), F.lit(-1).alias("j")).alias("t"), F.posexplode("e.cols").alias("i", "c")
    )
    born = born_at_start.unionByName(born_later).select(
        "repo_id", "table_name", "t", "i", "c",
        _column_key(F.lower(F.col("c.name"))).alias("name"),
    ).withColumn("qid", F.struct("table_name", "t", "i"))

    renames = after.where(F.col("e.kind") == "rename_col").select(
        "repo_id", "table_name", F.struct(F.col("k").alias("k"), F.lit(0).alias("j")).alias("edge"),
        _column_key(F.col("e.a")).alias("src"),
        _column_key(F.lower(F.col("e.b"))).alias("dst"), F.col("e.b").alias("display"),
    )
    drops = after.where(F.col("e.kind") == "drop_col").select(
        "repo_id", "table_name", "k", F.posexplode("e.names").alias("j", "n")
    ).select(
        "repo_id", "table_name", F.struct(F.col("k").alias("k"), F.col("j").cast("int").alias("j")).alias("edge"),
        _column_key(F.col("n")).alias("src"),
        F.lit(None).cast(renames.schema["dst"].dataType).alias("dst"), F.lit(None).cast("string").alias("display"),
    )
    edges = cut_lineage(renames.unionByName(drops))
    walked = H.walk_renames(edges.select("repo_id", "src", "dst", "edge")).select(
        "repo_id", F.col("edge").alias("first"), "last"
    )
    ends = edges.select("repo_id", F.col("edge").alias("last"), F.col("dst").isNull().alias("dropped"), "display")
    first = H.next_edge_after(born.select("repo_id", "name", "t", "qid"), edges).select(
        "repo_id", "qid", F.col("succ").alias("first")
    )
    fate = born.join(first, ["repo_id", "qid"], "left").join(walked, ["repo_id", "first"], "left").join(
        ends, ["repo_id", "last"], "left"
    )
    alive = fate.where(~F.coalesce("dropped", F.lit(False))).select(
        *table, "t", "i",
        F.struct(F.coalesce("display", F.col("c.name")).alias("name"), F.col("c.type").alias("type")).alias("col"),
    )
    columns = alive.groupBy(*table).agg(F.array_sort(F.collect_list(F.struct("t", "i", "col"))).alias("_cols"))
    return start.join(columns, table, "left").select(
        *table, "n_events", F.col("exists").alias("replay_exists"),
        F.when(F.col("known"), F.coalesce(
            F.transform("_cols", lambda x: x["col"]), F.array().cast(COLUMN_TYPE)
        ).cast(COLUMN_TYPE)).alias("replayed_columns"),
    )


def _without_prefix(name: Column, prefix: Column) -> Column:
    return F.when(name.startswith(prefix), name.substr(F.length(prefix) + 1, F.length(name))).otherwise(name)


def own_name(name: Column) -> Column:
    """A table's name as its repository sees it: lower case, no back quotes,
    and without the repository's own `catalog` and `database`."""
    plain = F.lower(F.regexp_replace(name, "`", ""))
    database = F.concat("database", F.lit("."))
    return _without_prefix(_without_prefix(plain, F.concat(F.lower("catalog"), F.lit("."), database)), database)


def table_events(files: DataFrame, commits: DataFrame, repositories: DataFrame) -> DataFrame:
    """Every table DDL statement as `(repo_id, name, target, k, e)`: the table it
    names, the new name if it renames it, its place in commit order, its change."""
    ddl = S.ddl_statements(files).withColumn("name", S.changed_table_of(F.col("statement"))).where("name is not null")
    scopes = I.repository_scopes(repositories).select("repo_id", "catalog", "database")
    target = F.when(F.col("statement").rlike(P.TABLE_RENAME), F.regexp_extract("statement", P.TABLE_RENAME, 2))
    return ddl.join(H.commit_times(commits), "commit_id").join(scopes, "repo_id", "left").select(
        "repo_id", own_name(F.col("name")).alias("name"), own_name(target).alias("target"),
        F.struct("committed_at", "script_id", "stmt_no").alias("k"),
        column_event(F.col("statement"), F.col("ddl_type")).alias("e"),
    )


def _renames() -> Column:
    return F.col("target").isNotNull() & (F.col("target") != F.col("name"))


def drop_void_renames(events: DataFrame) -> DataFrame:
    """`events` without the `target` of renames that found no table to rename.

    Whether a table was there depends on the last change of its name: a
    CREATE or DROP, or a rename that itself found a table. So the renames are
    judged again, on the judgement before, until none changes. A judgement rests
    on earlier renames only, which settles the earliest ones first.
    """
    moves = events.where(_renames()).select("repo_id", "name", "k", "target")
    absent = F.lit(None).cast("struct<k:struct<committed_at:timestamp,script_id:bigint,stmt_no:int>,there:boolean>")
    asked = lambda rows: rows.select("*", F.lit(0).alias("_kind"), absent.alias("state"))

    def last_state(queries: DataFrame, changes: DataFrame, name: str) -> DataFrame:
        told = changes.select("repo_id", "name", "k", F.lit(1).alias("_kind"), F.struct("k", "there").alias("state"))
        both = asked(queries).unionByName(told, allowMissingColumns=True)
        return running_last(both, ["repo_id", "name"], ["k", "_kind"], "state", name).where("_kind = 0").drop("_kind", "state")

    made = events.where(F.col("e.kind").isin("create", "replace", "drop")).select(
        "repo_id", "name", "k", (F.col("e.kind") != "drop").alias("there")
    )
    judged = cut_lineage(last_state(moves, made, "made").withColumn("found", F.lit(True)).withColumn("changed", F.lit(True)))
    while judged.where("changed").limit(1).count():
        found = judged.where("found")
        moved = found.select("repo_id", "name", "k", F.lit(False).alias("there")).unionByName(
            found.select("repo_id", F.col("target").alias("name"), "k", F.lit(True).alias("there"))
        )
        there = F.coalesce(F.greatest("made", "moved")["there"], F.lit(False))
        judged = cut_lineage(last_state(judged.drop("changed"), moved, "moved").select(
            "repo_id", "name", "k", "target", "made", there.alias("found"), (there != F.col("found")).alias("changed")
        ))
    void = judged.where("not found").select("repo_id", "k", F.lit(True).alias("_void"))
    return events.join(void, ["repo_id", "k"], "left").withColumn(
        "target", F.when(F.col("_void").isNull(), F.col("target"))
    ).drop("_void")


def current_tables(events: DataFrame) -> DataFrame:
    """The events of the tables that hold their names last, as `(repo_id, table_name, k, e)`.

    A name can stand for several tables in turn: a rename away frees it, and a
    rename onto it brings in another table with its own history. So each
    event looks for the next rename that touches its table's name. None:
    the table still has that name. A rename away: the event belongs to where
    that chain of renames ends. A rename onto it: another table took the
    name, and the event is past history.
    """
    renames = _renames()
    moment = lambda onto: F.struct("k.committed_at", "k.script_id", "k.stmt_no", F.lit(onto).alias("onto"))
    moved = events.where(renames)
    touching = moved.select("repo_id", F.col("name").alias("src"), moment(False).alias("edge")).unionByName(
        moved.select("repo_id", F.col("target").alias("src"), moment(True).alias("edge"))
    )
    name = F.when(renames, F.col("target")).otherwise(F.col("name"))
    lookups = events.select(
        "repo_id", name.alias("name"), moment(True).alias("t"),
        F.struct("k", name.alias("name"), F.coalesce(renames, F.lit(False)).alias("renames")).alias("qid"),
    )
    taken = F.coalesce(F.col("succ.onto"), F.lit(False))
    away = F.when(F.col("succ").isNotNull() & ~taken, F.struct("succ.committed_at", "succ.script_id", "succ.stmt_no"))
    found = cut_lineage(H.next_edge_after(lookups, touching).select(
        "repo_id", "qid.k", "qid.name", "qid.renames", taken.alias("taken"), away.alias("away")
    ))
    chain = found.where("renames").select(
        F.struct("repo_id", "k").alias("node"),
        F.when(F.col("away").isNotNull(), F.struct("repo_id", F.col("away").alias("k"))).alias("ptr"), "name", "taken",
    )
    ends = follow_to_end(chain).join(chain.select(F.col("node").alias("end"), "name", "taken"), "end").where(
        "not taken"
    ).select("node.repo_id", F.col("node.k").alias("via"), F.col("name").alias("table_name"))
    via = F.when(F.col("renames"), F.col("k")).otherwise(F.col("away"))
    followed = found.withColumn("via", via).join(ends, ["repo_id", "via"]).select("repo_id", "k", "table_name")
    stayed = found.where("not renames and away is null and not taken").select("repo_id", "k", F.col("name").alias("table_name"))
    return events.select("repo_id", "k", "e").join(stayed.unionByName(followed), ["repo_id", "k"])


def schema_replay(files: DataFrame, commits: DataFrame, repositories: DataFrame, declared: DataFrame) -> DataFrame:
    """Per repository and table: the columns its DDL history leaves it with,
    the declared columns, and whether they agree.

    `status` is `match`, `mismatch`, `unknown_columns` (created from a query),
    `undeclared`, `dropped`, `dropped_but_declared` or `never_created`.
    """
    events = cut_lineage(table_events(files, commits, repositories))
    events = cut_lineage(drop_void_renames(events))
    replayed = replay_tables(cut_lineage(current_tables(events)))
    decl = I.latest_declarations(repositories, declared).select(
        "repo_id", "table_name", F.col("columns").alias("declared_columns"), F.lit(True).alias("_declared")
    )
    both = replayed.join(decl, ["repo_id", "table_name"], "full")
    declared_flag = F.coalesce("_declared", F.lit(False))
    status = (
        F.when(F.col("n_events").isNull(), F.lit("never_created"))
        .when(~F.col("replay_exists") & declared_flag, F.lit("dropped_but_declared"))
        .when(~F.col("replay_exists"), F.lit("dropped"))
        .when(~declared_flag, F.lit("undeclared"))
        .when(F.col("replayed_columns").isNull(), F.lit("unknown_columns"))
        .when(_normalised(F.col("replayed_columns")) == _normalised(F.col("declared_columns")), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "repo_id", "table_name", F.coalesce("n_events", F.lit(0)).cast("int").alias("n_events"),
        F.coalesce("replay_exists", F.lit(False)).alias("replay_exists"),
        "replayed_columns", "declared_columns", status.alias("status"),
    )
