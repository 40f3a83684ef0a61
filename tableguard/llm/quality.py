"""Quality rules per document, and verdicts on whole hosts that fail them too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.llm.text import let, words

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(w: Column, size: int = 3) -> Column:
    """How many words of the array `w` lie in a window of `size` words that the
    array holds at least twice.

    Windows are compared by 64-bit hash. Only arrays with a repeated window
    sort their windows, next to which equal ones then stand.
    """
    def covered(starts: Column) -> Column:
        # Each window covers `size` words, less where the next one begins inside it.
        gaps = F.zip_with(F.slice(starts, 2, F.size(starts)), F.slice(starts, 1, F.size(starts) - 1), lambda b, a: b - a)
        return F.aggregate(gaps, F.lit(size), lambda n, gap: n + F.least(gap, F.lit(size)))

    def positions(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.array_distinct(F.flatten(F.zip_with(
            F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
        )))))

    hashes = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]),
    )
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        let(positions(h), covered)))


def with_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the counts the rules look at, each over the whole text.

    `word_chars` counts the characters in words, `n_symbols` those of
    `#*$%&|<>`, `n_dup_lines` the lines that hold a word and repeat an earlier
    line, `n_repeat_words` the words in repeated three-word windows. A null
    text counts as empty. Columns of these names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(t), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    out = docs.withColumn("_counts", counts)
    return out.withColumns({
        "n_words": F.col("_counts.n_words"),
        "word_chars": F.col("_counts.word_chars"),
        "n_symbols": (F.length(t) - F.length(F.regexp_replace(t, r"[#*$%&|<>]", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_counts.n_repeat_words"),
    }).drop("_counts")


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or mostly repeated windows: such a document goes whatever its host."""
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)


def rule_failures() -> dict[str, Column]:
    """The rules whose failures are counted per host."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "base": base_failed(),
        "symbols": F.col("n_symbols") * 10 > n,
        "dup_lines": F.col("n_dup_lines") * 20 > n,
        "word_length": ~(F.col("word_chars") / n).between(2, 15),
    }


def host_verdicts(metrics: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Per host: documents, failures, the shrunken failure rate and `host_ok`.

    A document fails when it breaks any rule. A host's own rate says little
    when it has few documents, so it is drawn towards the rate of all hosts: a
    beta prior is fitted to the hosts' rates by their mean and variance, and a
    host counts as bad when its posterior mean exceeds `max_rate`. Rows
    without a host are left out. Null and repeated rows need no care: each
    row counts once.
    """
    failed = F.greatest(*[c.cast("int") for c in rule_failures().values()])
    per_rule = [F.sum(c.cast("int")).alias(f"failed_{name}") for name, c in rule_failures().items()]
    hosts = metrics.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(failed).alias("n_failed"), *per_rule
    )
    rate = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("n_docs")).alias("noise")
    ).first()
    mean = min(max(fit["mean"] or 0.0, 1e-3), 1 - 1e-3)
    spread = mean * (1 - mean)
    # What is left of the variance once the chance error of each host's rate is taken off.
    between = max((fit["variance"] or 0.0) - spread * (fit["noise"] or 0.0), spread * 1e-3)
    weight = max(spread / between - 1, 1.0)
    shrunken = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", shrunken).withColumn("host_ok", F.col("failure_rate") <= max_rate)


def judge(metrics: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """`metrics` with `base_failed` and `kept`: a document stays when it passes
    the base rules and its host, if it has one, is not bad."""
    verdict = hosts.select(F.col("host").alias("_host"), F.col("host_ok").alias("_host_ok"))
    out = metrics.join(verdict, F.col(host) == F.col("_host"), "left")
    return out.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce("_host_ok", F.lit(True))
    ).drop("_host", "_host_ok")
