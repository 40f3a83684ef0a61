"""Comparing a Spark result with DuckDB reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "repositories", "git_commits", "migration_files", "ddl_audit_log", "backup_manifest",
    "live_tables", "declared_tables", "ddl_verdicts", "approvals", "employees", "orders",
    "backup_sizes", "approval_assignments", "run_events", "commit_parents", "live_columns",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def diff(df, sql: str, data_dir: str, limit: int = 5) -> list[str]:
    """Differences between the multisets of rows (columns matched by name)."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, data_dir)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: {scols} vs {dcols}")
        return problems
    a = Counter(srows)
    b = Counter(tuple(norm(x) for x in r) for r in drows)
    only_s = list((a - b).elements())
    only_d = list((b - a).elements())
    if only_s or only_d:
        problems.append(f"{len(only_s)} rows only in Spark, {len(only_d)} only in DuckDB (of {len(srows)}/{len(drows)})")
        problems += [f"  spark: {r}" for r in sorted(only_s, key=str)[:limit]]
        problems += [f"  duckdb: {r}" for r in sorted(only_d, key=str)[:limit]]
    return problems
