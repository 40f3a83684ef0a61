"""Which pages to keep by URL rules, and for hosts without a rule by who links to whom."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.session import cut_lineage


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z
    in lower case; empty without `://` or for a null."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to the next `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules that fits a url, else null.

    A rule is a domain and the beginning of a path, like `example.org/en/`. It
    fits the domain and its subdomains. Of equally long rules the first in
    the alphabet wins.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), [-ord(c) for c in r])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """`(src, dst, n)`: links from pages of one host to another host."""
    links = F.regexp_extract_all(F.col(html), F.lit(r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    target = F.col("link").substr(F.instr("link", "//"), F.length("link"))
    return pages.select(host_of(F.col(url)).alias("src"), F.explode(links).alias("link")).select(
        "src", host_of(F.concat(F.lit(":"), target)).alias("dst")
    ).where("src != '' and dst != '' and src != dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.6, tolerance: float = 1e-3) -> DataFrame:
    """`(host, trust, distrust)` by personalised PageRank.

    Trust starts at the hosts `seeds` (`host, trusted, blocked`) trusts and
    follows the links; distrust starts at blocked hosts and runs against them,
    to those who link there. Both walks are one table told apart by `walk`,
    so a round is one join and one aggregation. Each round shrinks what is
    still to come by `damping`, which gives the number of rounds for
    `tolerance`. Trust that reaches a host without links ends there.
    """
    forward = links.select(F.lit(0).alias("walk"), F.col("src").alias("at"), F.col("dst").alias("to"), "n")
    backward = links.select(F.lit(1).alias("walk"), F.col("dst").alias("at"), F.col("src").alias("to"), "n")
    steps = forward.unionByName(backward)
    total = steps.groupBy("walk", "at").agg(F.sum("n").alias("total"))
    steps = cut_lineage(steps.join(total, ["walk", "at"]).select("walk", "at", "to", (F.col("n") / F.col("total")).alias("share")))
    begin = seeds.select("host", F.posexplode(F.array(
        F.col("trusted").cast("double"), F.col("blocked").cast("double"))).alias("walk", "weight")).where("weight > 0")
    sums = {r["walk"]: r["s"] for r in begin.groupBy("walk").agg(F.sum("weight").alias("s")).collect()}
    scale = F.when(F.col("walk") == 0, F.lit(sums.get(0, 1.0))).otherwise(F.lit(sums.get(1, 1.0)))
    start = cut_lineage(begin.select("walk", "host", (F.col("weight") / scale * (1 - damping)).alias("score")))
    now = start
    for k in range(1, math.ceil(math.log(tolerance) / math.log(damping)) + 1):
        moved = now.withColumnRenamed("host", "at").join(steps, ["walk", "at"]).select(
            "walk", F.col("to").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        now = start.unionByName(moved).groupBy("walk", "host").agg(F.sum("score").alias("score"))
        if k % 3 == 0:
            now = cut_lineage(now)
    return now.groupBy("host").agg(
        F.sum(F.when(F.col("walk") == 0, F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("walk") == 1, F.col("score")).otherwise(0.0)).alias("distrust"),
    )


def judge_pages(
    pages: DataFrame, rules: dict[str, str], max_distrust: float = 0.5, url: str = "url", html: str = "html",
    page_id: str = "page_id", **walk,
) -> DataFrame:
    """Per page: `page_id, host, path, rule, trust, distrust, verdict`.

    `rules` maps rules to `allow` or `block`. A page without a rule goes by
    its host: it is blocked when distrust makes up more than `max_distrust`
    of the host's trust and distrust together. Hosts that neither reaches are
    allowed. Seeds are the hosts of pages with a rule, weighted by the pages.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    judged = pages.select(F.col(page_id), host.alias("host"), path.alias("path")).withColumn(
        "rule", match_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for verdict in sorted(set(rules.values())):
        by_rule = F.when(F.col("rule").isin([r for r, v in rules.items() if v == verdict]), verdict).otherwise(by_rule)
    judged = judged.withColumn("by_rule", by_rule)
    seeds = judged.where("by_rule is not null").groupBy("host").agg(
        F.sum((F.col("by_rule") == "allow").cast("long")).alias("trusted"),
        F.sum((F.col("by_rule") == "block").cast("long")).alias("blocked"))
    scores = spread_trust(host_links(pages, url, html), seeds, **walk)
    bad = F.coalesce(F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust")), F.lit(False))
    return judged.join(scores, "host", "left").select(
        page_id, "host", "path", "rule", F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
        F.coalesce("by_rule", F.when(bad, "block").otherwise("allow")).alias("verdict"))
