"""Table operators: typed loads, snapshots, restores and guarded schema changes.

Each change first copies the table (`snapshot_table`) and records the copy in
an append-only manifest table, so `restore_tables` can always bring the rows
back. Copies and rewrites are plain scan-and-write jobs: table data never
passes through the driver. Parquet tables in the session catalog cannot
rename or drop columns in place, so those changes write a staging table that
takes the original's name once it is complete.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, MapType, StringType, StructType

from tableguard.session import quote_ident, unique_name

MANIFEST_NAME = "ddl_backup_manifest"
MANIFEST_SCHEMA = (
    "catalog STRING, schema STRING, original_table STRING, backup_table STRING, "
    "timestamp STRING, commit_id STRING, stmt_no INT"
)


class BackupExistsError(RuntimeError):
    """A backup with the same name exists; nothing was copied or recorded."""


class MissingBackupError(RuntimeError):
    """A manifest names a backup that cannot be read; no table was replaced."""


@dataclass(frozen=True)
class ManifestRow:
    catalog: str
    schema: str
    original_table: str
    backup_table: str
    timestamp: str
    commit_id: str | None
    stmt_no: int | None


def split_name(spark: SparkSession, table: str) -> tuple[str, str]:
    """`(database, table)` of a possibly qualified name; the current database
    is used when none is given."""
    parts = table.split(".")
    if len(parts) >= 2:
        return parts[-2], parts[-1]
    return spark.catalog.currentDatabase(), parts[0]


def qualified(spark: SparkSession, table: str) -> str:
    db, name = split_name(spark, table)
    return f"{db}.{name}"


def manifest_table(spark: SparkSession, table: str) -> str:
    """The manifest table that lives beside `table`, created on first use."""
    db, _ = split_name(spark, table)
    name = f"{db}.{MANIFEST_NAME}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({MANIFEST_SCHEMA}) USING parquet")
    return name


def backup_stamp(now: dt.datetime) -> str:
    """`YYYYMMDD_HHMMSS` of `now` in UTC (naive times are taken as UTC)."""
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S")


def _changed(value: Column, cast: Column, given: DataType, declared: DataType) -> Column:
    """Whether a cast value says something else than the one it came from."""
    if given == declared or isinstance(declared, (DecimalType, MapType)):
        return F.lit(False)
    if isinstance(given, StringType):
        # A date may be cut out of a text with a time.
        return value.try_cast("timestamp") != cast.cast("timestamp") if isinstance(declared, DateType) else F.lit(False)
    return ~cast.try_cast(given).eqNullSafe(value)


def load_rows(spark: SparkSession, rows: DataFrame, table: str, schema: str | StructType) -> DataFrame:
    """Create `table` with the declared schema and append `rows` by position.

    Every value is cast to its declared type. A value that the cast loses or
    changes fails the job: 1.7 or an overflow for an integer column, a time for
    a date, 5 for a boolean, 16777217 for a float. Only decimals are rounded,
    to their scale. Text counts by what it says, so `7` fits an integer.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if len(rows.columns) != len(struct.fields):
        raise ValueError(f"{len(rows.columns)} input columns for {len(struct.fields)} declared ones")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet")
    cols = []
    for src, given, field in zip(rows.columns, rows.schema.fields, struct.fields):
        value = F.col(f"`{src}`")
        cast = value.try_cast(field.dataType)
        misfit = value.isNotNull() & (cast.isNull() | _changed(value, cast, given.dataType, field.dataType))
        checked = F.when(misfit, F.raise_error(
            F.concat(F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "), value.cast("string"))
        ).cast(field.dataType)).otherwise(cast)
        cols.append(checked.alias(field.name))
    rows.select(*cols).write.insertInto(table)
    return spark.table(table)


def snapshot_table(
    spark: SparkSession,
    table: str,
    commit_id: str | None,
    now: dt.datetime,
    stmt_no: int | None = None,
) -> ManifestRow:
    """Copy every row of `table` to `<table>_backup_<YYYYMMDD_HHMMSS>` and
    append one manifest row, only after the copy succeeded.

    Fails, recording nothing, when the backup name is taken.
    """
    db, name = split_name(spark, table)
    stamp = backup_stamp(now)
    backup = f"{name}_backup_{stamp}"
    if spark.catalog.tableExists(f"{db}.{backup}"):
        raise BackupExistsError(f"backup {db}.{backup} already exists")
    spark.table(f"{db}.{name}").write.format("parquet").mode("errorifexists").saveAsTable(f"{db}.{backup}")
    row = ManifestRow(spark.catalog.currentCatalog(), db, name, backup, stamp, commit_id, stmt_no)
    spark.createDataFrame([tuple(asdict(row).values())], MANIFEST_SCHEMA).write.insertInto(
        manifest_table(spark, table)
    )
    return row


def read_manifest(spark: SparkSession, database: str) -> DataFrame:
    return spark.table(f"{database}.{MANIFEST_NAME}")


def _full_name(row: ManifestRow, table: str) -> str:
    """`table` in the catalog and schema that a manifest row names."""
    return ".".join(quote_ident(part) for part in (row.catalog, row.schema, table) if part)


def restore_tables(spark: SparkSession, manifest: DataFrame) -> list[ManifestRow]:
    """Replace each original named in `manifest` with its earliest backup.

    The plan (one row per table) is resolved, every backup checked to be
    readable, and all copies written beside the originals before any table is
    touched: a failed write leaves every original. Originals may be present,
    changed or dropped; backups are kept, so the restore can be repeated.
    """
    plan = (
        manifest.groupBy("catalog", "schema", F.lower("original_table").alias("_key"))
        .agg(F.min(F.struct("timestamp", "backup_table", "original_table", "commit_id", "stmt_no")).alias("b"))
        .select("catalog", "schema", "b.original_table", "b.backup_table", "b.timestamp", "b.commit_id", "b.stmt_no")
        .collect()
    )
    rows = [ManifestRow(**r.asDict()) for r in plan]
    missing = [r for r in rows if not spark.catalog.tableExists(_full_name(r, r.backup_table))]
    if missing:
        raise MissingBackupError("backups not found: " + ", ".join(f"{r.schema}.{r.backup_table}" for r in missing))
    stages = [unique_name("stage") for _ in rows]
    try:
        for r, stage in zip(rows, stages):
            spark.table(_full_name(r, r.backup_table)).write.format("parquet").saveAsTable(_full_name(r, stage))
    except Exception:
        for r, stage in zip(rows, stages):
            spark.sql(f"DROP TABLE IF EXISTS {_full_name(r, stage)}")
        raise
    for r, stage in zip(rows, stages):
        names = [".".join(quote_ident(part) for part in (r.schema, name) if part) for name in (r.original_table, stage, unique_name("old"))]
        _swap(spark, *names, catalog=f"{quote_ident(r.catalog)}." if r.catalog else "")
    return rows


def _columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def _swap(spark: SparkSession, table: str, stage: str, old: str, catalog: str = "") -> None:
    """Let `stage` take the name of `table`, which may be absent. If it can't, `table` gets its name back.

    `catalog` ends in a dot and stands before all three names; new names are
    given without it, as Spark looks for them where the table is.
    """
    present = spark.catalog.tableExists(f"{catalog}{table}")
    if present:
        spark.sql(f"ALTER TABLE {catalog}{table} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {catalog}{stage} RENAME TO {table}")
    except Exception:
        if present:
            spark.sql(f"ALTER TABLE {catalog}{old} RENAME TO {table}")
        raise
    if present:
        spark.sql(f"DROP TABLE {catalog}{old}")


def _rewrite(spark: SparkSession, table: str, df_of) -> None:
    """Replace `table` with `df_of(current rows)`, written once to a new table
    that then takes the name. Until it has, the original rows stay: a failed
    write leaves `table` as it was, a failed swap gives it its name back."""
    db, _ = split_name(spark, table)
    stage, old = f"{db}.{unique_name('stage')}", f"{db}.{unique_name('old')}"
    df_of(spark.table(table)).write.format("parquet").saveAsTable(stage)
    _swap(spark, table, stage, old)


def add_column(
    spark: SparkSession, table: str, name: str, type_: str, commit_id: str | None, now: dt.datetime,
    stmt_no: int | None = None, snapshot: bool = True,
) -> ManifestRow | None:
    """Snapshot, then append a nullable column; existing rows read NULL."""
    row = snapshot_table(spark, table, commit_id, now, stmt_no) if snapshot else None
    spark.sql(f"ALTER TABLE {qualified(spark, table)} ADD COLUMNS (`{name}` {type_})")
    return row


def rename_column(
    spark: SparkSession, table: str, old: str, new: str, commit_id: str | None, now: dt.datetime,
    stmt_no: int | None = None, snapshot: bool = True,
) -> ManifestRow | None:
    """Snapshot, then rename a column keeping its values and position."""
    cols = _columns(spark, table)
    if old not in cols:
        raise ValueError(f"column {old} not in {table}")
    if new in cols:
        raise ValueError(f"column {new} already in {table}")
    row = snapshot_table(spark, table, commit_id, now, stmt_no) if snapshot else None
    _rewrite(spark, qualified(spark, table), lambda df: df.withColumnRenamed(old, new))
    return row


def drop_column(
    spark: SparkSession, table: str, name: str | list[str], commit_id: str | None, now: dt.datetime,
    stmt_no: int | None = None, snapshot: bool = True, if_exists: bool = False,
) -> ManifestRow | None:
    """Snapshot, then remove one or more columns keeping every row. An absent
    column is an error unless `if_exists`; without any to remove nothing is done."""
    cols = {c.lower(): c for c in _columns(spark, table)}
    names = [name] if isinstance(name, str) else name
    absent = [n for n in names if n.lower() not in cols]
    if absent and not if_exists:
        raise ValueError(f"column {', '.join(absent)} not in {table}")
    going = {cols[n.lower()] for n in names if n.lower() in cols}
    if not going:
        return None
    if len(going) == len(cols):
        raise ValueError(f"cannot drop every column of {table}")
    row = snapshot_table(spark, table, commit_id, now, stmt_no) if snapshot else None
    _rewrite(spark, qualified(spark, table), lambda df: df.drop(*going))
    return row


def truncate_table(
    spark: SparkSession, table: str, commit_id: str | None, now: dt.datetime,
    stmt_no: int | None = None, snapshot: bool = True,
) -> ManifestRow | None:
    """Snapshot, then remove every row keeping the schema."""
    row = snapshot_table(spark, table, commit_id, now, stmt_no) if snapshot else None
    spark.sql(f"TRUNCATE TABLE {qualified(spark, table)}")
    return row


def drop_table(
    spark: SparkSession, table: str, commit_id: str | None, now: dt.datetime,
    if_exists: bool = False, stmt_no: int | None = None, snapshot: bool = True,
) -> ManifestRow | None:
    """Snapshot, then drop the table. An absent table is an error unless
    `if_exists`, in which case nothing is copied."""
    name = qualified(spark, table)
    if not spark.catalog.tableExists(name):
        if if_exists:
            return None
        raise ValueError(f"table {name} does not exist")
    row = snapshot_table(spark, table, commit_id, now, stmt_no) if snapshot else None
    spark.sql(f"DROP TABLE {name}")
    return row


def table_diff(current: DataFrame, backup: DataFrame) -> DataFrame:
    """Full rows whose multiplicity differs between `current` and `backup`.

    Both sides are tagged +1 / -1 and summed per distinct row in one
    aggregation (NULLs group together), so there is no join to skew.
    """
    cols = backup.columns
    signed = current.select(*cols, F.lit(1).alias("_d")).unionByName(backup.select(*cols, F.lit(-1).alias("_d")))
    net = signed.groupBy(*cols).agg(F.sum("_d").alias("_n")).where(F.col("_n") != 0)
    return net.select(
        *cols,
        F.when(F.col("_n") > 0, "only_in_current").otherwise("only_in_backup").alias("side"),
        F.abs("_n").cast("bigint").alias("n"),
    )


def verify_copy(table: DataFrame, copy: DataFrame, part: Column) -> DataFrame:
    """Per `part` of a table: its rows in the table and in the copy, and whether they are the `same`.

    Rows are compared by two 64-bit hashes each, added up on one side and
    taken off on the other. So only sums are shuffled, the order of rows doesn't
    matter, and a changed, lost or doubled row shows in its part. Nulls equal nulls.
    """
    names = table.columns
    # A hash skips nulls, so where they stand is hashed as well.
    nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in names])
    digest = lambda salt: F.xxhash64(F.lit(salt), nulls, *[F.col(f"`{c}`") for c in names]).cast("decimal(20,0)")
    side = lambda df, sign: df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in table.schema]).select(
        part.alias("part"), F.lit(sign).alias("sign"), *[(digest(k) * sign).alias(f"h{k}") for k in (1, 2)])
    return side(table, 1).unionByName(side(copy, -1)).groupBy("part").agg(
        F.count(F.when(F.col("sign") > 0, 1)).alias("n_table"), F.count(F.when(F.col("sign") < 0, 1)).alias("n_backup"),
        ((F.sum("h1") == 0) & (F.sum("h2") == 0) & (F.sum("sign") == 0)).alias("same"))
