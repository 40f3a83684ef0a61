"""Calls and results of small chats, all made up for the tests."""

from __future__ import annotations

import json
import random

from tableguard.llm.tool_calls import link_tool_calls

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, call_id STRING, tool STRING, arguments STRING, level INT"
TOOLS = {"find": {"query": "STRING", "limit": "BIGINT?"}, "join": {"left": "OBJECT", "right": "OBJECT"}}


def linked(spark, rows):
    out = link_tool_calls(spark.createDataFrame([(*r, 9) for r in rows], SCHEMA), TOOLS)
    return out.sort("conv_id", "turn", "level", "part", "call_id").collect()


def call(conv, turn, call_id, tool, **arguments):
    return conv, turn, "assistant", None, call_id, tool, json.dumps(arguments)


def result(conv, turn, call_id, text="r"):
    return conv, turn, "tool", text, call_id, None, None


def test_results_follow_calls_and_calls_follow_their_needs(spark):
    need = lambda i: {"$result": i}
    rows = [result(1, 1, "c"), result(1, 2, "a"), call(1, 3, "c", "join", right=need("b"), left=need("a")), call(1, 4, "a", "find", query="q"),
            call(1, 5, "b", "find", limit=3, query='"é"\n'), result(1, 6, "b"), (1, 0, "user", "hi", None, None, None)]
    got = linked(spark, rows)
    assert [(r.call_id, r.part, r.status) for r in got] == [
        (None, 0, "ok"), ("a", 1, "ok"), ("a", 2, "ok"), ("b", 1, "ok"), ("b", 2, "ok"), ("c", 1, "ok"), ("c", 2, "ok")]
    assert got[3].json == '{"arguments":{"limit":3,"query":"\\"é\\"\\n"},"id":"b","role":"call","tool":"find"}'
    for r in got:
        line = json.loads(r.json)
        assert json.dumps(line, sort_keys=True, separators=(",", ":"), ensure_ascii=False) == r.json


def test_odd_calls(spark):
    need = lambda i: {"$result": i}
    rows = [call(1, 1, "x", "find", query=5, more=1), call(1, 1, "y", "find", query="q"), call(1, 1, "z", "nothing"), result(1, 2, "lost"),
            call(2, 1, "p", "join", left=need("q"), right=need("q")), call(2, 1, "q", "join", left=need("p"), right=need("p")),
            (3, 1, "assistant", None, "bad", "find", "{not json"), result(4, 1, None), call(4, 1, None, "find", query="q"),
            call(5, 1, "d", "find", query="q"), call(5, 1, "d", "find", query="q"), result(5, 1, "d"), result(5, 2, "d"), (None, None, None, None, None, None, None)]
    got = linked(spark, rows)
    assert len(got) == len(rows)
    status = {(r.conv_id, r.call_id, r.part): r.status for r in got if r.conv_id and r.conv_id < 5}
    assert status == {
        (1, "x", 1): "invalid: more: unknown, query: not STRING", (1, "y", 1): "no result", (1, "z", 1): "invalid: unknown tool",
        (1, "lost", 2): "no call", (2, "p", 1): "circle", (2, "q", 1): "circle", (3, "bad", 1): "invalid: no JSON",
        (4, None, 2): "no call", (4, None, 1): "no result"}
    assert sorted(r.status for r in got if r.conv_id == 5) == ["ok", "ok", "repeated", "repeated"]
    assert linked(spark, []) == []


def test_order_against_a_plain_search(spark):
    rng = random.Random(6)
    rows, chats = [], {}
    for conv in range(12):
        calls = {f"c{i}": (rng.randint(1, 20), rng.sample([f"c{j}" for j in range(10)], rng.choice([0, 0, 1, 1, 2]))) for i in range(8)}
        chats[conv] = calls
        rows += [call(conv, turn, i, "join", **dict(zip(("left", "right"), ({"$result": n} for n in needs), strict=False))) for i, (turn, needs) in calls.items()]

    def place(calls, i, above=()):
        """The turn and level of a call, or none if it waits for itself."""
        if i in above:
            return None
        met = [place(calls, n, (*above, i)) for n in calls[i][1] if n in calls]
        return None if None in met else (max([calls[i][0], *[t for t, _ in met]]), max([-1, *[level for _, level in met]]) + 1)

    got = {(r.conv_id, r.call_id): (r.turn, r.level) for r in linked(spark, rows)}
    want = {(conv, i): place(calls, i) or (calls[i][0], None) for conv, calls in chats.items() for i in calls}
    assert got == want and sum(level is None for _, level in want.values()) > 3 and max(level or 0 for _, level in want.values()) > 1
