"""The manual approval gate and how it behaves over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.text import norm_lower, strip, utc_wall_clock

WINDOW_MINUTES = 1440


def minutes_between(start: Column, end: Column) -> Column:
    """`end - start` in minutes, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)


def approval_gate(needs: DataFrame, approvals: DataFrame) -> DataFrame:
    """For each script needing approval, whether the gate passed in its window.

    `needs` holds `(script_id, needs_approval)`. The deciding request is the
    latest (then larger id); no answer or an answer after the window times out.
    """
    want = needs.where("needs_approval").select("script_id").distinct()
    reqs = approvals.join(want, "script_id", "left_semi")
    per_script = reqs.groupBy("script_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_requests"),
        F.max_by(F.struct("requested_at", "decided_at", "decision"), F.struct("requested_at", "approval_id")).alias("d"),
    )
    waited = minutes_between(F.col("d.requested_at"), F.col("d.decided_at"))
    status = (
        F.when(F.col("d").isNull(), F.lit("NOT_REQUESTED"))
        .when(F.col("d.decided_at").isNull() | (waited > WINDOW_MINUTES), F.lit("TIMED_OUT"))
        .when(norm_lower(F.col("d.decision")) == "approved", F.lit("APPROVED"))
        .otherwise(F.lit("REJECTED"))
    )
    return want.join(per_script, "script_id", "left").select(
        "script_id",
        F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
        status.alias("gate_status"),
        (status == "APPROVED").alias("approved"),
    )


def approval_latency(approvals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per approver: decisions, approximate median and p90 wait, maximum wait."""
    decided = approvals.where(F.col("decided_at").isNotNull() & F.col("approver").isNotNull()).select(
        strip("approver").alias("approver"),
        minutes_between(F.col("requested_at"), F.col("decided_at")).alias("latency"),
    )
    return decided.groupBy("approver").agg(
        F.count(F.lit(1)).alias("n_decisions"),
        F.percentile_approx("latency", 0.5, accuracy).alias("p50_minutes"),
        F.percentile_approx("latency", 0.9, accuracy).alias("p90_minutes"),
        F.max("latency").alias("max_minutes"),
    )


def approval_timeouts(approvals: DataFrame) -> DataFrame:
    """Requests never answered, or answered after the window."""
    waited = minutes_between(F.col("requested_at"), F.col("decided_at"))
    kind = F.when(F.col("decided_at").isNull(), F.lit("undecided")).when(waited > WINDOW_MINUTES, F.lit("late"))
    return approvals.select(
        "approval_id", "script_id", "requested_at", kind.alias("kind"),
        F.when(F.col("decided_at").isNotNull(), waited).alias("minutes_waited"),
    ).where(F.col("kind").isNotNull())


def route_changes(summary: DataFrame, reverts: DataFrame, gate: DataFrame) -> DataFrame:
    """What a push does next per script; the first rule that holds wins.

    `summary` has `(script_id, commit_id, ambiguous, needs_approval)`,
    `reverts` `(commit_id, is_revert)` and `gate` `(script_id, gate_status)`.
    """
    df = summary.join(reverts, "commit_id", "left").join(gate.select("script_id", "gate_status"), "script_id", "left")
    route = (
        F.when(F.coalesce("is_revert", F.lit(False)), F.lit("RESTORE"))
        .when(F.col("ambiguous"), F.lit("REJECT"))
        .when(F.col("needs_approval") & ~F.coalesce(F.col("gate_status") == "APPROVED", F.lit(False)), F.lit("AWAIT_APPROVAL"))
        .otherwise(F.lit("EXECUTE"))
    )
    return df.select("script_id", route.alias("route"), *[c for c in df.columns if c != "script_id"])


def approval_load_by_week(approvals: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per approver and week (from Monday, UTC): requests received, and how many
    were answered, by anyone, within the window."""
    received = assignments.select("approval_id", norm_lower("approver").alias("approver")).where("approver <> ''").distinct()
    waited = minutes_between(F.col("requested_at"), F.col("decided_at"))
    in_time = F.count(F.when(waited <= WINDOW_MINUTES, 1))
    week = F.to_date(F.date_trunc("week", utc_wall_clock("requested_at")))
    return received.join(approvals.drop("approver"), "approval_id").groupBy("approver", week.alias("week")).agg(
        F.count(F.lit(1)).alias("n_requests"), in_time.alias("n_in_time"), (F.count(F.lit(1)) - in_time).alias("n_timed_out")
    )
