"""Session helpers: where to cut lineage and where scratch tables live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    It is read from the session. Only a local session without one gets a fresh
    temporary folder, since there every task runs on the same machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableguard-ckpt-"))
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint folder so iterative jobs keep short plans."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def quote_ident(name: str) -> str:
    """Back-quote each part of a possibly qualified name."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's sinks and streaming checkpoints.

    It lives under `spark.tableguard.work.dir` when that is set, else beside
    the session's checkpoint folder, which every executor can reach.
    """
    base = spark.conf.get("spark.tableguard.work.dir", None) or f"{checkpoint_dir(spark).rstrip('/')}/tableguard"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame) -> DataFrame:
    """Write `df` to the shared work folder and read it again.

    Like `cut_lineage`, but with the size of its files. Spark takes a join's
    size for the product of its sides' and a checkpoint keeps that estimate, so
    after many rounds of joins planning itself becomes slow and nothing is broadcast.
    """
    path = work_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
