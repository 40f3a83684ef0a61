"""What the executor's journal tells: when each statement of a script began and ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions import patterns as P
from tableguard.functions.text import norm_lower
from tableguard.operators import scripts as S

INSERT = r"(?i)^INSERT\s+INTO\b"
WIPE = r"(?i)^(?:TRUNCATE|DROP\s+TABLE|CREATE\s+OR\s+REPLACE\s+TABLE|INSERT\s+OVERWRITE)\b"
PAUSE_MINUTES = 15


def repeated_inserts(events: DataFrame, files: DataFrame) -> DataFrame:
    """Inserts that took effect twice or more since their table was last emptied.

    Every attempt at a migration begins at its first statement, so what had run
    before a failure runs again. Events match statements by number.
    """
    stmt = F.col("statement")
    kind = F.when(stmt.rlike(INSERT), "insert").when(stmt.rlike(WIPE), "wipe")
    table = F.coalesce(S.risky_table_of(stmt), F.lower(S.extracted(stmt, P.WRITTEN_TABLE)))
    stmts = S.distinct_statements(files, keep=("repo_id",)).select(
        "script_id", "stmt_no", "repo_id", table.alias("table_name"), kind.alias("kind")).where("table_name is not null and kind is not null")
    ended = events.where(norm_lower("event") == "finished").select("script_id", "stmt_no", "event_ts").distinct()
    effects = stmts.join(ended, ["script_id", "stmt_no"])
    wiped = effects.where("kind = 'wipe'").groupBy("repo_id", "table_name").agg(F.max("event_ts").alias("wiped_at"))
    held = effects.where("kind = 'insert'").join(wiped, ["repo_id", "table_name"], "left").where("wiped_at is null or event_ts > wiped_at")
    return held.groupBy("script_id", "stmt_no", "repo_id", "table_name").agg(
        F.count(F.lit(1)).alias("n_applied"), F.min("event_ts").alias("first_at"), F.max("event_ts").alias("last_at")).where("n_applied > 1")


def stalled_attempts(events: Column) -> Column:
    """The attempts in a script's `(event_ts, stmt_no, event)` events that broke off inside a statement.

    A pause of more than 15 minutes separates attempts. One has stalled when
    nothing but the start of statements happened at its last moment.
    """
    ordered = F.sort_array(events)
    pause = lambda a, b: F.unix_micros(b["event_ts"]) - F.unix_micros(a["event_ts"]) > PAUSE_MINUTES * 60_000_000
    begins = lambda all_: F.filter(F.sequence(F.lit(1), F.size(all_)), lambda i: F.coalesce(pause(F.get(all_, i - 2), F.get(all_, i - 1)), F.lit(True)))

    def attempts(s: Column) -> Column:
        return F.transform(s["begins"], lambda i, k: F.slice(
            s["events"], i, F.coalesce(F.get(s["begins"], k + 1), F.size(s["events"]) + 1) - i))

    def judged(attempt: Column) -> Column:
        at_end = F.filter(attempt, lambda e: e["event_ts"] == F.element_at(attempt, -1)["event_ts"])
        return F.struct(
            attempt[0]["event_ts"].alias("started_at"), at_end[0]["event_ts"].alias("stalled_at"), F.array_min(at_end["stmt_no"]).alias("stmt_no"),
            F.size(F.filter(attempt, lambda e: e["event"] == "finished")).cast("long").alias("n_finished"),
            F.forall(at_end, lambda e: e["event"] == "started").alias("stalled"))

    parts = F.transform(F.array(ordered), lambda all_: F.struct(all_.alias("events"), begins(all_).alias("begins")))
    return F.filter(F.flatten(F.transform(parts, lambda s: F.transform(attempts(s), judged))), lambda a: a["stalled"])
