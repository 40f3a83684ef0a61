"""Commit graphs checked against brute-force walks over small built histories.
Commit ids and messages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from tableguard.operators import commits as C

SCHEMA = (
    "commit_id STRING, repo_id BIGINT, parent_id STRING, author STRING, message STRING, "
    "committed_at TIMESTAMP, pushed_at TIMESTAMP, branch STRING"
)
T0 = dt.datetime(2024, 1, 1)


def cid(n: int) -> str:
    return f"{n:040x}"


def commit(n, parent, message, minutes, repo=1):
    t = T0 + dt.timedelta(minutes=minutes)
    return (cid(n), repo, parent, "dev", message, t, t, "main")


def test_commit_depth_matches_walk_on_shuffled_forest(spark):
    rng = random.Random(7)
    rows, parent = [], {}
    for n in range(1, 400):
        p = None if n % 97 == 1 else cid(rng.randrange(max(1, n - 5), n))
        if n % 53 == 0:
            p = cid(10_000 + n)  # a parent that is not in the table makes a root
        parent[cid(n)] = p
        rows.append(commit(n, p, "change", n))
    rows += rows[:20]  # redeliveries
    rng.shuffle(rows)
    got = {r.commit_id: (r.depth, r.root_id) for r in C.commit_depth(spark.createDataFrame(rows, SCHEMA)).collect()}

    def walk(c):
        d = 0
        while parent.get(c) in parent:
            c, d = parent[c], d + 1
        return d, c

    assert got == {c: walk(c) for c in parent}


def test_revert_pairs_body_subject_and_missing(spark):
    rows = [
        commit(1, None, "Add table x", 1),
        commit(2, cid(1), 'Revert "Add table x"\n\nThis reverts commit ' + cid(1) + ".", 2),
        commit(3, cid(2), "Tune y", 3),
        commit(4, cid(3), "Tune y", 4),
        commit(5, cid(4), '  Revert "Tune y"', 5),
        commit(6, cid(5), 'Revert "Nothing like this"', 6),
        commit(7, cid(6), 'revert "Tune y"', 7),
        commit(8, cid(7), 'Revert "x"\r\nThis reverts commit ' + cid(999) + ".\r\n", 8),
    ]
    got = {r.commit_id: (r.reverted_commit_id, r.matched_by, r.found)
           for r in C.revert_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        cid(2): (cid(1), "body", True),
        cid(5): (cid(4), "subject", True),
        cid(6): (None, None, False),
        cid(8): (cid(999), "body", False),
    }


def test_revert_chains_match_recursive_definition(spark):
    # 1 <- 2 <- 3 <- 4 : a chain of reverts; 5 and 6 both revert 1's sibling 10.
    body = 'Revert "{s}"\n\nThis reverts commit {c}.'
    rows = [commit(1, None, "base", 1), commit(10, None, "other", 1)]
    rows.append(commit(2, None, body.format(s="base", c=cid(1)), 2))
    rows.append(commit(3, None, body.format(s="r2", c=cid(2)), 3))
    rows.append(commit(4, None, body.format(s="r3", c=cid(3)), 4))
    rows.append(commit(5, None, body.format(s="other", c=cid(10)), 5))
    rows.append(commit(6, None, body.format(s="other", c=cid(10)), 6))
    rows.append(commit(7, None, body.format(s="r6", c=cid(6)), 7))
    got = {r.commit_id: (r.n_reverts, r.undone, r.chain_depth)
           for r in C.revert_chains(spark.createDataFrame(rows, SCHEMA)).collect()}
    edges = {cid(2): cid(1), cid(3): cid(2), cid(4): cid(3), cid(5): cid(10), cid(6): cid(10), cid(7): cid(6)}

    def undone(c):
        return any(not undone(s) for s, d in edges.items() if d == c)

    def depth(c):
        return max([depth(s) + 1 for s, d in edges.items() if d == c], default=0)

    want = {d: (sum(1 for x in edges.values() if x == d), undone(d), depth(d)) for d in set(edges.values())}
    assert got == want
    assert got[cid(1)] == (1, True, 3)
    assert got[cid(10)] == (2, True, 2)
