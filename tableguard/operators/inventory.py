"""Declared tables versus catalog listings.

Declarations and listings are DataFrames, so a reconciliation covers every
repository and namespace in one job. Set differences are anti joins keyed by
`(repo_id, table_name)`; no listing is ever paired with every declaration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.patterns import BACKUP_MARK, PROTECTED_TABLES
from tableguard.functions.text import norm_lower, strip

DROP_ACTION = "DRIFT_EXTRA_TABLE"
REVIEW = "REVIEW_REQUIRED"
CREATE_ACTION = "AUTO_CREATE"


def is_protected(name: Column) -> Column:
    """The audit log, the backup manifest and backup copies are never drift."""
    return name.isin(*PROTECTED_TABLES) | name.contains(BACKUP_MARK)


def latest_declarations(repositories: DataFrame, declared: DataFrame) -> DataFrame:
    """Effective declarations: entries of the repository's own namespace (or
    without a schema), one per trimmed lower-cased name, the largest `pos` winning."""
    repos = repositories.select("repo_id", F.lower("namespace").alias("_ns"))
    own = declared.join(repos, "repo_id").where(
        F.col("schema").isNull() | (norm_lower("schema") == F.col("_ns"))
    )
    winner = own.groupBy("repo_id", norm_lower("name").alias("table_name")).agg(
        F.max_by(F.struct(strip("name").alias("declared_name"), "pos", "columns"), "pos").alias("w")
    )
    return winner.select("repo_id", "table_name", "w.declared_name", "w.pos", "w.columns")


def listed_tables(live: DataFrame) -> DataFrame:
    """Non-temporary listing rows, one per (listing, database, name)."""
    return live.where(~F.col("is_temporary")).dropDuplicates(["listing_id", "database", "table_name"])


def latest_listing(live: DataFrame) -> DataFrame:
    """The tables of each (catalog, database)'s most recent listing."""
    rows = listed_tables(live)
    heads = rows.groupBy("catalog", "database").agg(
        F.max(F.struct("listed_at", "listing_id")).alias("h")
    ).select("catalog", "database", F.col("h.listing_id").alias("listing_id"))
    return rows.join(heads, ["catalog", "database", "listing_id"]).select(
        "catalog", "database", "table_name", "listing_id", "listed_at"
    )


def repository_scopes(repositories: DataFrame) -> DataFrame:
    """The (catalog, database) each repository's tables are listed under."""
    return repositories.select(
        "repo_id", "catalog", F.lower("namespace").alias("database"), "auto_fix"
    )


def live_by_repository(repositories: DataFrame, live: DataFrame) -> DataFrame:
    """`(repo_id, table_name)` of each repository's latest listing, names normalised."""
    latest = latest_listing(live)
    return repository_scopes(repositories).join(latest, ["catalog", "database"]).select(
        "repo_id", norm_lower("table_name").alias("table_name")
    ).distinct()


def create_sql_of(declared_name: Column, columns: Column) -> Column:
    """`CREATE TABLE name (col type, ...)` in declared order; NULL when the
    column list is NULL or holds a NULL name or type."""
    broken = columns.isNull() | F.exists(columns, lambda c: c["name"].isNull() | c["type"].isNull())
    body = F.array_join(F.transform(columns, lambda c: F.concat(c["name"], F.lit(" "), c["type"])), ", ")
    return F.when(~broken, F.concat(F.lit("CREATE TABLE "), declared_name, F.lit(" ("), body, F.lit(")")))


def _listed_repositories(repositories: DataFrame, live: DataFrame) -> DataFrame:
    scopes = repository_scopes(repositories)
    listed = listed_tables(live).select("catalog", "database").distinct()
    return scopes.join(listed, ["catalog", "database"], "left_semi").select("repo_id", "auto_fix")


def missing_tables(repositories: DataFrame, declared: DataFrame, live: DataFrame) -> DataFrame:
    """Declared tables absent from the latest listing, with the statement that creates them."""
    decl = latest_declarations(repositories, declared).join(
        _listed_repositories(repositories, live).select("repo_id"), "repo_id", "left_semi"
    )
    return decl.join(live_by_repository(repositories, live), ["repo_id", "table_name"], "left_anti").select(
        "repo_id", "table_name", create_sql_of(F.col("declared_name"), F.col("columns")).alias("create_sql")
    )


def extra_tables(repositories: DataFrame, declared: DataFrame, live: DataFrame) -> DataFrame:
    """Listed tables nobody declared, as review suggestions. Nothing is dropped."""
    decl = latest_declarations(repositories, declared).select("repo_id", "table_name")
    extra = (
        live_by_repository(repositories, live)
        .join(decl, ["repo_id", "table_name"], "left_anti")
        .where(~is_protected(F.col("table_name")))
    )
    return extra.select(
        "repo_id",
        "table_name",
        F.concat(F.lit("DROP TABLE IF EXISTS "), F.col("table_name")).alias("statement"),
        F.lit(DROP_ACTION).alias("action"),
        F.lit(REVIEW).alias("status"),
    )


def drift_report(repositories: DataFrame, declared: DataFrame, live: DataFrame) -> DataFrame:
    """MISSING and EXTRA drift per repository, before anything is created.

    MISSING rows carry the create statement and, for repositories with
    auto-fix, the `AUTO_CREATE` action whose status the creation fills in.
    """
    fix = repositories.select("repo_id", "auto_fix")
    missing = missing_tables(repositories, declared, live).join(fix, "repo_id").where(
        ~is_protected(F.col("table_name"))
    ).select(
        "repo_id",
        "table_name",
        F.lit("MISSING").alias("drift"),
        F.col("create_sql").alias("statement"),
        F.when(F.col("auto_fix"), F.lit(CREATE_ACTION)).alias("action"),
        F.lit(None).cast("string").alias("status"),
    )
    extra = extra_tables(repositories, declared, live).select(
        "repo_id", "table_name", F.lit("EXTRA").alias("drift"), "statement", "action", "status"
    )
    return missing.unionByName(extra)


def drift_history(repositories: DataFrame, declared: DataFrame, live: DataFrame) -> DataFrame:
    """Per past listing: live tables, declared tables missing, unprotected extras.

    Each listed name is flagged declared or not by one join on
    `(repo_id, table_name)`; missing = declared count minus declared names present.
    """
    decl = latest_declarations(repositories, declared).select("repo_id", "table_name")
    n_decl = decl.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_declared"))
    rows = listed_tables(live).join(repository_scopes(repositories), ["catalog", "database"]).select(
        "listing_id", "repo_id", "listed_at", norm_lower("table_name").alias("table_name")
    )
    flagged = rows.join(decl.withColumn("declared", F.lit(True)), ["repo_id", "table_name"], "left")
    per_listing = flagged.groupBy("listing_id", "repo_id").agg(
        F.max("listed_at").alias("listed_at"),
        F.countDistinct("table_name").cast("int").alias("n_live"),
        F.countDistinct(F.when(F.col("declared"), F.col("table_name"))).alias("n_present"),
        F.countDistinct(
            F.when(F.col("declared").isNull() & ~is_protected(F.col("table_name")), F.col("table_name"))
        ).cast("int").alias("n_extra"),
    )
    return per_listing.join(n_decl, "repo_id", "left").select(
        "listing_id",
        "repo_id",
        "listed_at",
        "n_live",
        (F.coalesce("n_declared", F.lit(0)) - F.col("n_present")).cast("int").alias("n_missing"),
        "n_extra",
    )


def table_lifecycle(live: DataFrame) -> DataFrame:
    """Per listed table: first and last sighting, listings holding it, still there."""
    rows = listed_tables(live)
    latest = latest_listing(live).select("catalog", "database", "table_name", F.lit(True).alias("in_latest"))
    seen = rows.groupBy("catalog", "database", "table_name").agg(
        F.min("listed_at").alias("first_seen"),
        F.max("listed_at").alias("last_seen"),
        F.countDistinct("listing_id").cast("int").alias("n_listings"),
    )
    return seen.join(latest, ["catalog", "database", "table_name"], "left").select(
        "catalog", "database", "table_name", "first_seen", "last_seen", "n_listings",
        F.coalesce("in_latest", F.lit(False)).alias("in_latest"),
    )


def validate_declarations(repositories: DataFrame, declared: DataFrame) -> DataFrame:
    """Every problem of every declaration entry, one row per (entry, problem)."""
    ns = repositories.select("repo_id", F.lower("namespace").alias("_ns"))
    last_pos = declared.groupBy("repo_id", norm_lower("name").alias("_key")).agg(F.max("pos").alias("_last"))
    df = declared.withColumn("_key", norm_lower("name")).join(ns, "repo_id", "left").join(
        last_pos, ["repo_id", "_key"], "left"
    )
    problems = F.array(
        F.when(F.col("name") != strip("name"), F.lit("padded_name")),
        F.when(F.col("_last") > F.col("pos"), F.lit("duplicate_name")),
        F.when(F.col("schema").isNull(), F.lit("null_schema")),
        F.when(
            F.col("schema").isNotNull() & ~norm_lower("schema").eqNullSafe(F.col("_ns")), F.lit("foreign_schema")
        ),
        F.when(F.col("columns").isNull(), F.lit("null_columns")),
        F.when(F.size("columns") == 0, F.lit("empty_columns")),
        F.when(
            F.exists("columns", lambda c: c["name"].isNull() | c["type"].isNull()), F.lit("null_column_field")
        ),
    )
    return df.select(
        "repo_id", "pos", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")
    ).distinct()
