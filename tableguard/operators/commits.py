"""Commit history: reverts, what they undo, and each commit's place in its history.

Graph walks (ancestry, revert chains) are iterative DataFrame joins whose
number of rounds grows with the logarithm or the length of the longest chain,
never with the number of commits; lineage is cut after every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.patterns import REVERTS_COMMIT
from tableguard.functions.text import first_line, split_lines, strip
from tableguard.operators.chains import follow_to_end
from tableguard.operators.ordering import running_last
from tableguard.session import cut_lineage


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One row per commit id; redeliveries are exact copies."""
    return commits.dropDuplicates(["commit_id"])


def is_revert_message(message: Column) -> Column:
    """The stripped message starts with `Revert "` exactly; NULL is not a revert."""
    return F.coalesce(strip(message).startswith('Revert "'), F.lit(False))


def flag_reverts(commits: DataFrame) -> DataFrame:
    return distinct_commits(commits).select("commit_id", is_revert_message(F.col("message")).alias("is_revert"))


def reverted_id_in_body(message: Column) -> Column:
    """The id of the first line reading `This reverts commit <40 hex>.`, else NULL."""
    lines = F.filter(F.transform(split_lines(message), strip), lambda line: line.rlike(REVERTS_COMMIT))
    return F.regexp_extract(F.try_element_at(lines, F.lit(1)), REVERTS_COMMIT, 1)


def revert_subject(message: Column) -> Column:
    """Text between `Revert "` and the last `"` of the first line of the
    stripped message (the text `is_revert_message` looks at)."""
    line = strip(first_line(strip(message)))
    pattern = r'(?s)^Revert "(.*)"'
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))


def revert_pairs(commits: DataFrame) -> DataFrame:
    """Match each revert to the commit it reverts: by the id in its body, else
    by its quoted subject (the latest earlier commit of the repository whose
    trimmed first line equals it; ties go to the larger id).

    The subject match is an as-of lookup: reverts and candidate commits are
    scanned together per (repository, first line) in time order, and each
    revert takes the last candidate before it. No pairs are generated, and
    the scan is sliced, so a first line shared by a large share of all commits
    (such as a stock merge message) is not one task.
    """
    c = distinct_commits(commits)
    reverts = c.where(is_revert_message(F.col("message"))).select(
        "commit_id", "repo_id", "committed_at",
        reverted_id_in_body(F.col("message")).alias("body_id"),
        revert_subject(F.col("message")).alias("subject"),
    )
    by_body = reverts.where(F.col("body_id").isNotNull()).select(
        "commit_id", "repo_id", F.col("body_id").alias("reverted_commit_id"), F.lit("body").alias("matched_by")
    )
    pending = reverts.where(F.col("body_id").isNull())
    queries = pending.where(F.col("subject").isNotNull()).select(
        "repo_id", F.col("subject").alias("key"), F.col("committed_at").alias("t"),
        F.lit(0).alias("kind"), F.col("commit_id").alias("q_id"), F.lit(None).cast("string").alias("cand_id"),
    )
    candidates = c.select(
        "repo_id", strip(first_line("message")).alias("key"), F.col("committed_at").alias("t"),
        F.lit(1).alias("kind"), F.lit(None).cast("string").alias("q_id"), F.col("commit_id").alias("cand_id"),
    ).where(F.col("key").isNotNull())
    scanned = running_last(queries.unionByName(candidates), ["repo_id", "key"], ["t", "kind", "cand_id"], "cand_id", "hit")
    matched = scanned.where(F.col("kind") == 0).select(
        F.col("q_id").alias("commit_id"), F.col("hit").alias("reverted_commit_id")
    )
    by_subject = pending.select("commit_id", "repo_id").join(matched, "commit_id", "left").select(
        "commit_id", "repo_id", "reverted_commit_id",
        F.when(F.col("reverted_commit_id").isNotNull(), F.lit("subject")).alias("matched_by"),
    )
    pairs = by_body.unionByName(by_subject)
    known = c.select(F.col("commit_id").alias("reverted_commit_id"), F.lit(True).alias("found"))
    return pairs.join(known, "reverted_commit_id", "left").select(
        "commit_id", "repo_id", "reverted_commit_id", "matched_by", F.coalesce("found", F.lit(False)).alias("found")
    )


def revert_chains(commits: DataFrame) -> DataFrame:
    """Resolve reverts of reverts.

    A commit is undone when some commit undoing it is itself not undone.
    Edges point to earlier commits, so the graph is acyclic and repeated
    relaxation settles after as many rounds as the longest chain; each round
    is one join of the (small) edge set with the current state. Commits that
    revert each other in a circle, which only damaged history holds, raise an error.
    """
    edges = revert_pairs(commits).where("found").select(
        F.col("commit_id").alias("src"), F.col("reverted_commit_id").alias("dst")
    ).distinct()
    edges = cut_lineage(edges)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    state = cut_lineage(nodes.select("node", F.lit(False).alias("undone"), F.lit(0).alias("depth")))
    for _ in range(state.count() + 1):
        incoming = edges.join(
            state.select(F.col("node").alias("src"), F.col("undone").alias("src_undone"), F.col("depth").alias("src_depth")),
            "src",
        ).groupBy(F.col("dst").alias("node")).agg(
            F.bool_or(~F.col("src_undone")).alias("undone_new"),
            (F.max("src_depth") + 1).alias("depth_new"),
        )
        undone = F.coalesce("undone_new", F.lit(False))
        depth = F.coalesce("depth_new", F.lit(0))
        nxt = cut_lineage(state.join(incoming, "node", "left").select(
            "node", undone.alias("undone"), depth.alias("depth"),
            ((undone != F.col("undone")) | (depth != F.col("depth"))).alias("_changed"),
        ))
        changed = nxt.where("_changed").limit(1).count()
        state = nxt.drop("_changed")
        if changed == 0:
            break
    else:
        raise ValueError("reverts form a cycle")
    n_in = edges.groupBy(F.col("dst").alias("commit_id")).agg(F.count(F.lit(1)).cast("int").alias("n_reverts"))
    return n_in.join(state.withColumnRenamed("node", "commit_id"), "commit_id").select(
        "commit_id", "n_reverts", "undone", F.col("depth").cast("int").alias("chain_depth")
    )


def parent_links(commits: DataFrame) -> DataFrame:
    """`(node, ptr)` from every commit to its parent; NULL where that is not among the commits."""
    c = distinct_commits(commits).select("commit_id", "parent_id")
    ids = c.select(F.col("commit_id").alias("parent_id"), F.lit(True).alias("_known"))
    return c.join(ids, "parent_id", "left").select(
        F.col("commit_id").alias("node"), F.when(F.col("_known"), F.col("parent_id")).alias("ptr"))


def commit_depth(commits: DataFrame) -> DataFrame:
    """Distance of every commit from its root, and that root. A commit whose
    parent is not among the commits is a root."""
    c = distinct_commits(commits).select("commit_id", "repo_id")
    return c.join(follow_to_end(parent_links(commits)).withColumnRenamed("node", "commit_id"), "commit_id").select(
        "commit_id", "repo_id", F.col("hops").alias("depth"), F.col("end").alias("root_id")
    )


def revert_rate_by_repo(commits: DataFrame) -> DataFrame:
    """Per repository: commits, reverts, commits that stay undone, revert share."""
    c = distinct_commits(commits).select(
        "commit_id", "repo_id", is_revert_message(F.col("message")).alias("is_revert")
    )
    undone = revert_chains(commits).where("undone").select("commit_id", F.lit(True).alias("_undone"))
    return (
        c.join(undone, "commit_id", "left")
        .groupBy("repo_id")
        .agg(
            F.count(F.lit(1)).alias("n_commits"),
            F.count(F.when(F.col("is_revert"), 1)).alias("n_reverts"),
            F.count(F.when(F.col("_undone"), 1)).alias("n_undone"),
        )
        .withColumn("revert_rate", F.col("n_reverts") / F.col("n_commits"))
    )
