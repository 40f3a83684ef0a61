"""Branches and merges: what each side of a merge changed on its own.

A history is cut into lines: every commit belongs to the line of the deepest
commit that first parents connect it to, at a place counted from the root. The line
through a root is a trunk. Histories that a trunk has taken in are nested, so
two numbers say most about a commit: its `entry`, the first place of the trunk that has it
behind it, and its `reach`, the highest place of the trunk that it has behind itself.
Only what lies behind a commit and entered the trunk after its reach, usually
the branch it is on, is looked at line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.operators import scripts as S
from tableguard.operators.chains import best_behind, follow_to_end
from tableguard.operators.ordering import fold_in_slices, sliced
from tableguard.session import written

BLOCK = 64  # places of a line that are joined under one key
NEVER = (1 << 63) - 1  # the entry of commits that the trunk doesn't take in


def commit_lines(parents: DataFrame) -> DataFrame:
    """`node, line, place, tree` of every commit that `(node, parent, parent_no)` names. A circle of parents raises an error.

    `tree` is the trunk of the root that first parents lead to.
    """
    first = parents.groupBy("node").agg(F.min_by("parent", F.struct("parent_no", "parent")).alias("ptr"))
    roots = parents.select(F.col("parent").alias("node")).distinct().join(first, "node", "left_anti")
    links = written(first.unionByName(roots.withColumn("ptr", F.lit(None).cast("bigint"))))
    places = written(follow_to_end(links).select("node", "end", F.col("hops").alias("place")))
    tips = best_behind(links.join(places, "node").select("node", "ptr", F.struct("place", "node").alias("value")))
    lines = written(tips.join(places, "node").select("node", F.col("best.node").alias("line"), "place", "end"))
    trunks = lines.where("place = 0").select("end", F.col("line").alias("tree"))
    return written(lines.join(trunks, "end").drop("end"))


def trees_behind(links: DataFrame, lines: DataFrame) -> DataFrame:
    """`trunk, tree`: the trees that each trunk's tree has taken commits from, directly or through others, and itself."""
    itself = lines.where("place = 0").select(F.col("tree").alias("trunk"), "tree")
    seen = written(links.select(F.col("tree").alias("trunk"), F.col("to_tree").alias("tree")).union(itself).distinct())
    n, before = seen.count(), 0
    while n > before:
        further = seen.where("trunk != tree").select(F.col("trunk").alias("tree"), F.col("tree").alias("_tree"))
        seen = written(seen.union(seen.join(further, "tree").select("trunk", F.col("_tree").alias("tree"))).distinct())
        n, before = seen.count(), n
    return seen


def trunk_contacts(links: DataFrame, seen: DataFrame, lines: DataFrame) -> DataFrame:
    """`trunk, node, line, place, entry, reach` of every commit, for each trunk whose tree has taken in commits of its tree.

    What enters a trunk at some place brings along all that is lower on its line, and
    what the links from there lead to. Reaches are found in the same way with
    links and places turned round. Each round carries the values one change of line
    further; the rows are sorted once, in slices, so a long line is not one task.
    """
    moves = links.join(seen, "tree").select("trunk", F.explode(F.array(
        F.struct(F.lit(False).alias("up"), "line", "at", "to_line", "to_place"),
        F.struct(F.lit(True).alias("up"), F.col("to_line").alias("line"), (-F.col("to_place")).alias("at"),
                 F.col("line").alias("to_line"), (-F.col("at")).alias("to_place")))).alias("m")).select("trunk", "m.*").where("to_line != trunk")
    moves = written(moves.withColumn("id", F.monotonically_increasing_id()))
    keys, order = ["up", "trunk", "line"], [F.desc("place"), "asks"]
    arrive = moves.select("up", "trunk", F.col("to_line").alias("line"), F.col("to_place").alias("place"), "id", F.lit(False).alias("asks"))
    leave = moves.where("line != trunk").select("up", "trunk", "line", F.col("at").alias("place"), "id", F.lit(True).alias("asks"))
    rows = sliced(arrive.unionByName(leave), keys, order)
    start = written(moves.where("line = trunk").select("id", F.col("at").alias("value")))
    values, changed = start, True
    while changed:
        now = rows.join(values, "id", "left").withColumn("arrived", F.when(~F.col("asks"), F.col("value")))
        found = written(fold_in_slices(now, keys, "arrived", "least", F.min, F.least).where("asks and least is not null").select(
            "id", F.col("least").alias("value"), (~F.col("least").eqNullSafe(F.col("value"))).alias("new")))
        changed = not found.where("new").isEmpty()
        values = start.unionByName(found.select("id", "value"))
    asked = lines.join(seen, "tree").select("trunk", "node", "line", "place")
    points = asked.where("line != trunk").select("trunk", "line", "node", F.lit(True).alias("asks"), F.explode(F.array(
        F.struct(F.lit(False).alias("up"), "place"), F.struct(F.lit(True).alias("up"), (-F.col("place")).alias("place")))).alias("p"))
    rows = sliced(arrive.join(values, "id").drop("id").unionByName(
        points.select("trunk", "line", "node", "asks", "p.*"), allowMissingColumns=True), keys, order)
    found = fold_in_slices(rows, keys, "value", "least", F.min, F.least).where("asks").groupBy("trunk", "node", "line").agg(
        F.max("place").alias("place"),
        F.coalesce(F.max(F.when(~F.col("up"), F.col("least"))), F.lit(NEVER)).alias("entry"),
        F.coalesce(F.max(F.when(F.col("up"), -F.col("least"))), F.lit(-1)).alias("reach"))
    return written(found.unionByName(asked.where("line = trunk").select("*", F.col("place").alias("entry"), F.col("place").alias("reach"))))


def beside_trunk(sides: DataFrame, links: DataFrame, contacts: DataFrame) -> DataFrame:
    """`merge, parent, line, place`: how far up each line lies what a parent has behind it and the trunk, up to the parent's reach, has not.

    Each round follows the links that leave the stretches found in the round
    before, so there are as many rounds as changes of line on a way back, however
    long the lines are.
    """
    entries = contacts.select("trunk", F.col("node").alias("to_node"), "entry")
    leaving = written(links.join(entries, "to_node").where("line != trunk and to_line != trunk").select(
        "trunk", "line", "at", "to_line", "to_place", "entry"))
    side = ["merge", "parent", "trunk", "reach", "line"]
    known = written(sides.where("entry > reach").select(*side, "place", F.lit(-1).cast("bigint").alias("before")))
    while not (grown := known.where("place > before")).isEmpty():
        reached = grown.join(leaving, ["trunk", "line"]).where("at > before and at <= place and entry > reach").groupBy(
            "merge", "parent", "trunk", "reach", F.col("to_line").alias("line")).agg(F.max("to_place").alias("place"))
        known = written(known.select(*side, "place", F.col("place").alias("before")).unionByName(reached, allowMissingColumns=True)
                            .groupBy(*side).agg(F.max("place").alias("place"), F.coalesce(F.max("before"), F.lit(-1)).alias("before")))
    return known.select("merge", "parent", "line", "place")


def side_changes(merges: DataFrame, beside: DataFrame, changes: DataFrame) -> DataFrame:
    """`merge, parent, table_name, n`: the changes that one parent alone has behind it, for tables that another parent changed as well.

    `merges` holds each merge's `trunk`, the parent `top` that reaches highest on
    it, its `reach` and the `next` highest one. What entered the trunk between
    the two is the top parent's own, unless another parent has it as well. It is
    counted by running totals per table, since it can be most of a history.
    """
    piece = lambda parent, above, place, low, high, sign: F.struct(
        parent.alias("parent"), above.alias("above"), place.alias("place"), low.alias("low"), high.alias("high"), F.lit(sign).alias("sign"))
    none, s = F.lit(-1).cast("bigint"), F.col("s")
    other = F.try_element_at(F.filter("s", lambda x: x["parent"] != F.col("top")), F.lit(1))
    pieces = beside.groupBy("merge", "line").agg(F.sort_array(F.collect_list(F.struct("place", "parent")), asc=False).alias("s")).join(merges, "merge").select(
        "merge", "trunk", "line", "top", F.explode(F.array(
            piece(s[0]["parent"], F.coalesce(F.try_element_at("s", F.lit(2))["place"], none), s[0]["place"], F.col("reach"), F.lit(NEVER), 1),
            piece(F.col("top"), none, other["place"], F.col("next"), F.col("reach"), -1))).alias("p"),
    ).select("merge", "trunk", "line", "top", "p.*").where("place > above and high > low")
    block = lambda place: F.floor(place / BLOCK)
    blocks = pieces.withColumn("block", F.explode(F.sequence(block(F.col("above") + 1), block(F.col("place")))))
    placed = changes.select("trunk", "line", F.col("place").alias("at"), block(F.col("place")).alias("block"), "entry", "table_name", "n")
    counted = written(blocks.join(placed, ["trunk", "line", "block"]).where("at > above and at <= place and entry > low and entry <= high").groupBy(
        "merge", "parent", "top", "table_name").agg(F.sum(F.col("n") * F.col("sign")).alias("n")))
    asked = counted.where("parent != top").select("merge", "table_name").distinct().join(merges.where("reach > next"), "merge").select(
        "merge", F.col("top").alias("parent"), "trunk", "table_name", F.lit(True).alias("asks"),
        F.explode(F.array(F.struct(F.col("reach").alias("entry"), F.lit(1).alias("sign")), F.struct(F.col("next").alias("entry"), F.lit(-1).alias("sign")))).alias("q"))
    entered = changes.where(F.col("entry") < NEVER).groupBy("trunk", "table_name", "entry").agg(F.sum("n").alias("n")).withColumn("asks", F.lit(False))
    rows = sliced(entered.unionByName(asked.select("*", "q.*").drop("q"), allowMissingColumns=True), ["trunk", "table_name"], ["entry", "asks"])
    add = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    between = fold_in_slices(rows, ["trunk", "table_name"], "n", "total", F.sum, add).where("asks").select(
        "merge", "parent", "table_name", (F.col("total") * F.col("sign")).alias("n"))
    return counted.drop("top").unionByName(between).groupBy("merge", "parent", "table_name").agg(F.sum("n").alias("n")).where("n > 0")


def merge_conflicts(parents: DataFrame, files: DataFrame) -> DataFrame:
    """Tables that migrations on more than one side of a merge changed, so that their order matters.

    A side's own commits are those that only this parent of the merge has
    behind it. `n_sides` counts the parents that changed the table and
    `n_statements` their DDL statements on it. Work grows with the commits and
    with what merged branches hold that their trunk had not yet taken in, not
    with the histories behind the merges. Commits are numbered first, as
    their ids would be most of what the rounds write.
    """
    ids = written(parents.select("commit_id").union(parents.select("parent_id")).distinct().withColumn("node", F.monotonically_increasing_id()))
    parents = written(parents.groupBy("commit_id", "parent_id").agg(F.min("parent_no").alias("parent_no")).join(ids, "commit_id").join(
        ids.select(F.col("commit_id").alias("parent_id"), F.col("node").alias("parent")), "parent_id").select("node", "parent", "parent_no"))
    lines = commit_lines(parents)
    child = lines.select("node", "line", F.col("place").alias("at"), "tree")
    parent = lines.select(F.col("node").alias("parent"), F.col("line").alias("to_line"), F.col("place").alias("to_place"), F.col("tree").alias("to_tree"))
    links = written(parents.join(child, "node").join(parent, "parent").where("line != to_line").select(
        F.col("parent").alias("to_node"), "line", "at", "tree", "to_line", "to_place", "to_tree"))
    contacts = trunk_contacts(links, trees_behind(links, lines), lines)

    merged = parents.groupBy("node").count().where("count > 1").join(lines, "node").select("node", F.col("tree").alias("trunk"))
    sides = written(parents.join(merged, "node").select(F.col("node").alias("merge"), "parent", "trunk").join(
        contacts.withColumnRenamed("node", "parent"), ["trunk", "parent"]))
    merges = written(sides.groupBy("merge", "trunk").agg(F.sort_array(F.collect_list(F.struct("reach", "parent")), asc=False).alias("s")).select(
        "merge", "trunk", F.col("s")[0]["parent"].alias("top"), F.col("s")[0]["reach"].alias("reach"), F.col("s")[1]["reach"].alias("next")))
    changes = S.ddl_statements(files, keep=("commit_id",)).withColumn("table_name", S.changed_table_of(F.col("statement"))).where(
        "table_name is not null").groupBy("commit_id", "table_name").agg(F.count(F.lit(1)).alias("n"))
    changes = written(changes.join(ids, "commit_id").drop("commit_id").join(contacts, "node").drop("node", "reach"))
    per_side = side_changes(merges, beside_trunk(sides, links, contacts), changes)
    found = per_side.groupBy("merge", "table_name").agg(F.count(F.lit(1)).cast("int").alias("n_sides"), F.sum("n").alias("n_statements")).where("n_sides > 1")
    return found.join(ids.withColumnRenamed("node", "merge"), "merge").select("commit_id", "table_name", "n_sides", "n_statements")
