"""Passages that repeat a stretch of words over and over, found in whole texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_tree(s: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """The suffix tree of numbers from 1 up, whose last one, 0, stands nowhere else, built from left to right.

    Returns the child below each node and first number, under the key
    `node * width + number` with `width = max(s) + 1`; and where each node's
    edge starts and ends in `s`. Leaves come in the order of their suffixes
    and end with `s`. Node 0 is the root.
    """
    n, width = len(s), max(s) + 1
    child, start, end, link = {}, [0], [0], [0]
    node = edge = length = waiting = 0  # the place reached in the tree, and how many suffixes still end there
    for i, c in enumerate(s):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + s[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                parent = node
            else:
                at = start[below]
                span = end[below] - at
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if s[at + length] == c:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                parent = child[key] = len(start)
                start.append(at)
                end.append(at + length)
                link.append(0)
                start[below] = at + length
                child[parent * width + s[at + length]] = below
                child[parent * width + c] = parent + 1
            start.append(i)
            end.append(n)
            link.append(0)
            if unlinked:
                link[unlinked] = parent
            unlinked = parent if below is not None else 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return child, start, end


class CommonPrefixes:
    """How far the suffixes at two places of `s`, of numbers from 1 up, agree: in constant time for each pair."""

    def __init__(self, s: list[int]):
        n, width = len(s) + 1, max(s) + 1
        child, start, end = suffix_tree([*s, 0])
        keys = np.fromiter(child, np.int64, len(child))
        order = np.argsort(keys)
        children = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        first = np.searchsorted(keys[order], np.arange(len(start) + 1) * width).tolist()
        # A tour through the tree notes each leaf, and the depth of the highest node passed since the leaf
        # before: that is where the two part.
        suffixes, shared, parted, depth, stack = [], [], 0, 0, [(0, 0, 0)]
        while stack:
            node, depth, turn = stack.pop()
            if turn >= 0:
                parted = turn
            depth += end[node] - start[node]
            if end[node] == n:
                suffixes.append(n - depth)
                shared.append(parted)
                continue
            below = children[first[node]:first[node + 1]]
            stack.extend([(c, depth, depth) for c in below[:0:-1]])
            stack.append((below[0], depth, -1))
        self.rank = np.empty(n, np.int64)
        self.rank[suffixes] = np.arange(n)
        self.least = [np.array(shared, np.int32)]  # the least of 1, 2, 4, ... neighbours
        while 2 ** len(self.least) <= n:
            row, half = self.least[-1].copy(), 2 ** (len(self.least) - 1)
            row[:-half] = np.minimum(row[:-half], row[half:])
            self.least.append(row)
        self.least = np.array(self.least)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        k = np.frexp(high - low + 1)[1] - 1
        return np.minimum(self.least[k, low], self.least[k, high - (1 << k) + 1])


def next_smaller(values: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or the length."""
    found, open_ = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return found


def runs(s: list[int], min_length: int, min_repeats: int) -> np.ndarray:
    """`start, length, period` of the runs in `s`, numbers from 1 up, in this order.

    The longest Lyndon word at a place ends before the next smaller suffix.
    Each run has such a word as its period under the order of the numbers or
    the reverse one, so these words, extended both ways, give all runs.
    """
    n = len(s)
    after, before = CommonPrefixes(s), CommonPrefixes(s[::-1])
    rank = after.rank[:n]
    rising, falling = np.array(next_smaller(rank.tolist())), np.array(next_smaller((-rank).tolist()))
    inside = np.flatnonzero(falling < n)
    a, b = np.r_[np.arange(n), inside], np.r_[rising, falling[inside]]
    left, right = before(n - a, n - b), after(a, b)
    found = np.stack([a - left, b - a + left + right, b - a], 1)
    return np.unique(found[found[:, 1] >= np.maximum(min_length, min_repeats * found[:, 2])], axis=0)


def repeated_stretches(hashes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Where words lie that belong to a passage of `size` words found twice or more; `size` is a power of two."""
    n, step = len(hashes), 1
    while step < size and len(hashes) > step:
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + hashes[step:]
        step *= 2
    if step < size:
        return []
    order = np.argsort(hashes)
    twice = np.flatnonzero(np.diff(hashes[order]) == 0)
    if not len(twice):
        return []
    edge = np.zeros(n + 1, np.int64)
    at = np.union1d(order[twice], order[twice + 1])
    edge[at] += 1
    edge[at + size] -= 1
    covered = np.diff(np.r_[0, np.cumsum(edge) > 0].astype(np.int8))
    return list(zip(np.flatnonzero(covered > 0).tolist(), np.flatnonzero(covered < 0).tolist(), strict=True))


def text_runs(words: list[bytes], min_length: int, min_repeats: int) -> np.ndarray:
    """The runs among the words of a text.

    A run holds nothing but passages that stand in it twice, so suffix trees
    are only built where a passage of some length recurs.
    """
    size = 1 << ((min_length - min_length // min_repeats).bit_length() - 1)
    found = [np.empty((0, 3), np.int64)]
    for a, b in repeated_stretches(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), size):
        if b - a >= min_length:
            number: dict[bytes, int] = {}
            found.append(runs([number.setdefault(w, len(number) + 1) for w in words[a:b]], min_length, min_repeats) + [a, 0, 0])
    return np.concatenate(found)


def collapse_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3, text: str = "text", doc_id: str = "doc_id",
) -> DataFrame:
    """`doc_id, runs, collapsed` for each text: its runs, and its words without the repeats.

    A run is a stretch of words that repeats its first `period` words at least
    `min_repeats` times (2 or more; the last time may break off), with the
    smallest period, at least `min_length` words, and as long as it can be.
    Runs are ordered by start and period and may overlap. `collapsed` joins by single spaces
    the words that no run holds behind its first period. A null text has no
    words. Rows without an id and equal rows are treated like any others; other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def collapse(batches):
        import pyarrow as pa

        for batch in batches:
            all_runs, collapsed = [], []
            for value in batch.column(1).to_pylist():
                words = (value or b"").split()
                found = text_runs(words, min_length, min_repeats)
                if len(found):
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, found[:, 0] + found[:, 2], 1)
                    np.add.at(edge, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                all_runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found.tolist()])
                collapsed.append(b" ".join(words).decode())
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(all_runs, kind), pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])

    return texts.mapInArrow(collapse, f"doc_id {texts.schema[0].dataType.simpleString()}, runs {RUNS}, collapsed string")
