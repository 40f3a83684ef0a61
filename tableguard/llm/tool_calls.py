"""Tool calls of chats linked to their results, ordered, checked and written as canonical JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.session import cut_lineage


def argument_errors(arguments: Column, tool: Column, schemas: dict[str, dict[str, str]]) -> Column:
    """What is wrong with a call's parsed arguments, as a sorted list.

    `schemas` gives each tool its arguments and their types (`STRING`,
    `BIGINT`, `BOOLEAN`, `OBJECT`, ...); a type ending in `?` may be left out.
    """
    found = F.array(F.lit("unknown tool"))
    for name, arguments_of in schemas.items():
        errors = []
        for arg, kind in sorted(arguments_of.items()):
            is_type = F.regexp_extract(F.schema_of_variant(F.try_variant_get(arguments, f"$.{arg}", "variant")), "^[A-Z]+", 0)
            errors.append(F.when(is_type.isNull() & F.lit(not kind.endswith("?")), f"{arg}: missing").when(
                is_type != kind.rstrip("?"), f"{arg}: not {kind.rstrip('?')}"))
        keys = F.json_object_keys(F.to_json(arguments))
        extra = F.transform(F.array_except(keys, F.array(*map(F.lit, arguments_of))), lambda k: F.concat(k, F.lit(": unknown")))
        found = F.when(tool == name, F.array_sort(F.concat(F.array_compact(F.array(*errors)), F.coalesce(extra, F.array())))).otherwise(found)
    return F.when(arguments.isNull(), F.array(F.lit("no JSON"))).otherwise(found)


def json_object(**fields: Column) -> Column:
    """A JSON object with keys in order and no blanks; values are JSON already, nulls are left out."""
    parts = [F.concat(F.lit(f'"{k}":'), v) for k, v in sorted(fields.items())]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))


def json_string(c: Column) -> Column:
    """A string as JSON writes it."""
    whole = F.to_json(F.struct(c.alias("s")))
    return F.when(c.isNotNull(), whole.substr(F.lit(6), F.length(whole) - 6))


def order_calls(calls: DataFrame) -> DataFrame:
    """`conv_id, call_id, turn, level`: when each call can be made.

    A call that uses results comes after the calls that gave them, at the
    latest of their turns and its own, and one level up. In each round the
    calls go whose needs are all met. Calls in a circle have no level; a need
    that no call of the chat answers is passed over.
    """
    own = calls.select("conv_id", "call_id", "turn").distinct()
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct().join(
        own.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_semi")
    waiting = cut_lineage(needs)
    done = cut_lineage(own.join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0)))
    layers, fresh = [done], done
    met = None
    while not waiting.isEmpty() and not fresh.isEmpty():
        answered = waiting.join(fresh.select("conv_id", F.col("call_id").alias("need"), F.col("turn").alias("at"), "level"), ["conv_id", "need"])
        met = answered if met is None else met.unionByName(answered)
        met = cut_lineage(met.groupBy("conv_id", "call_id", "need").agg(F.max("at").alias("at"), F.max("level").alias("level")))
        waiting = cut_lineage(waiting.join(met.select("conv_id", "call_id", "need"), ["conv_id", "call_id", "need"], "left_anti"))
        ready = met.join(waiting, ["conv_id", "call_id"], "left_anti").groupBy("conv_id", "call_id").agg(
            F.max("at").alias("at"), (F.max("level") + 1).alias("level"))
        fresh = cut_lineage(ready.join(own, ["conv_id", "call_id"]).select(
            "conv_id", "call_id", F.greatest("turn", "at").alias("turn"), "level"))
        met = cut_lineage(met.join(fresh, ["conv_id", "call_id"], "left_anti"))
        layers.append(fresh)
    ordered = reduce(DataFrame.unionByName, layers)
    circle = own.join(ordered, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(None).cast("int"))
    return ordered.unionByName(circle)


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict[str, str]]) -> DataFrame:
    """One row per message, call and result: `conv_id, turn, level, part, call_id, status, json`.

    `messages` has `conv_id, turn, role, text, call_id, tool, arguments`. A row
    with a `tool` is a call, with its arguments as JSON; a row of role `tool` is
    the result of the call with its id; any other is plain text. Arguments
    like `{"$result":"id"}` stand for the result of another call. Sorted by
    `conv_id, turn, level, part, call_id`, each result follows its call and
    each call what it needs, whatever order they came in.

    `status` is `ok`, `invalid: ...`, `no result`, `circle`, or `no call` for a
    result without one. Of calls that share an id the first turn counts, of
    results too; further ones get the status `repeated`. Calls without an id
    have no result. Keys of the JSON are sorted and blanks left out, so equal
    messages give equal lines.
    """
    base = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    plain = base.where("tool is null and (role is null or role != 'tool')").select(
        "conv_id", "turn", F.lit(0).alias("level"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("call_id"),
        F.lit("ok").alias("status"), json_object(content=json_string(F.col("text")), role=json_string(F.col("role"))).alias("json"))

    parsed = F.try_parse_json("arguments")
    calls = base.where("tool is not null").withColumns({
        "errors": argument_errors(parsed, F.col("tool"), schemas), "canonical": F.to_json(parsed),
        "needs": F.regexp_extract_all(F.coalesce(F.to_json(parsed), F.lit("")), F.lit(r'\{"\$result":"([^"\\]+)"\}'), F.lit(1))})
    calls = calls.withColumn("json", json_object(
        arguments=F.coalesce("canonical", json_string(F.col("arguments"))), id=json_string(F.col("call_id")),
        role=F.lit('"call"'), tool=json_string(F.col("tool")))).select("conv_id", "turn", "call_id", "errors", "needs", "json")
    results = base.where("tool is null and role = 'tool'").select("conv_id", "turn", "call_id", json_object(
        content=json_string(F.col("text")), id=json_string(F.col("call_id")), role=F.lit('"tool"')).alias("json"))

    ids = ["conv_id", "call_id"]
    pick = lambda rows, *more: rows.where("call_id is not null and conv_id is not null").groupBy(*ids).agg(
        F.min(F.struct("turn", "json", *more)).alias("first"), F.count(F.lit(1)).alias("n")).select(*ids, "first.*", "n")
    first_calls, first_results = cut_lineage(pick(calls, "errors", "needs")), cut_lineage(pick(results))
    order = order_calls(first_calls)
    answered = first_results.select(*ids, F.lit(True).alias("answered"))
    linked = cut_lineage(first_calls.drop("turn").join(order, ids).join(answered, ids, "left"))
    status = F.when(F.size("errors") > 0, F.concat(F.lit("invalid: "), F.array_join("errors", ", "))).when(
        F.col("level").isNull(), "circle").when(F.col("answered").isNull(), "no result").otherwise("ok")
    made = linked.select("conv_id", "turn", "level", F.lit(1).alias("part"), "call_id", status.alias("status"), "json")
    given = first_results.select(*ids, F.col("turn").alias("came"), "json").join(
        order.withColumn("known", F.lit(True)), ids, "left").select(
        "conv_id", F.coalesce("turn", "came").alias("turn"), "level", F.lit(2).alias("part"), "call_id",
        F.when(F.col("known"), "ok").otherwise("no call").alias("status"), "json")

    def others(rows: DataFrame, firsts: DataFrame, part: int, without_id: str) -> DataFrame:
        """Rows beyond the first of their id, equal ones included, and rows without an id."""
        line = ["conv_id", "turn", "call_id", "json"]
        met = rows.where("call_id is not null and conv_id is not null").select(*line, F.lit(1).alias("k"))
        rest = met.unionByName(firsts.select(*line, F.lit(-1).alias("k"))).groupBy(*line).agg(F.sum("k").alias("k"))
        again = rest.where("k > 0").select(*line, F.explode(F.sequence(F.lit(1), F.col("k"))).alias("_")).withColumn("status", F.lit("repeated"))
        alone = rows.where("call_id is null or conv_id is null").select(*line).withColumn("status", F.lit(without_id))
        return again.drop("_").unionByName(alone).select(
            "conv_id", "turn", F.lit(None).cast("int").alias("level"), F.lit(part).alias("part"), "call_id", "status", "json")

    return reduce(DataFrame.unionByName, [
        plain, made, given, others(calls, first_calls, 1, "no result"), others(results, first_results, 2, "no call")])
