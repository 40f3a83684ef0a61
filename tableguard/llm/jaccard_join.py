"""Documents that share most of their word sequences, found without comparing all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableguard.llm.components import connected_components
from tableguard.session import cut_lineage


SENT_ROWS = 1_000_000  # of two numbers each, about 50 MB as a hash table


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct sequences of `size` words.

    A-Z count as a-z. A text with fewer words is one sequence; without words
    there is none. Spark gives all Python workers the same hash seed.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.int64)
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = max(1, len(h) - size + 1)
    out = np.full(n, min(len(h), size), np.uint64)
    for k in range(min(len(h), size)):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + h[k:k + n]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((out ^ (out >> np.uint64(32))).view(np.int64))


def least_overlap(n, percent: int):
    """How many shingles a set of `n` must share with any set it links to."""
    return -(-percent * n // 100)


def spare(n):
    """How many shared shingles more than one the first screen asks for."""
    return n // 16 + 1


def search(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest node it is connected to by links inside this group.

    Each set x must share T shingles with a partner. Of the inverted lists of
    its shingles the longest L are set aside; the others are merged, and only
    sets met T - L times are looked up in the long lists by binary search.
    Sets already connected to x are passed over.
    """
    m, sizes = len(sets), np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(m), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    label = np.arange(m)
    for x in np.argsort(-sizes, kind="stable"):
        if (label == label[x]).all():
            break
        need = least_overlap(sizes[x], percent)
        lo, hi = np.searchsorted(tokens, sets[x], "left"), np.searchsorted(tokens, sets[x], "right")
        by_length = np.argsort(hi - lo, kind="stable")
        longest = (hi - lo)[by_length[-1]]
        aside = min(need - 1, int(need / (0.1 * np.log2(longest + 1) + 1)))
        short, long = by_length[:len(by_length) - aside], by_length[len(by_length) - aside:]
        met = np.bincount(np.concatenate([owner[lo[i]:hi[i]] for i in short]), minlength=m)
        found = np.flatnonzero((met >= need - aside) & (label != label[x]))
        if not len(found):
            continue
        shared = met[found]
        for i in long:
            at = owner[lo[i]:hi[i]]
            k = np.searchsorted(at, found)
            shared = shared + ((k < len(at)) & (at[np.minimum(k, len(at) - 1)] == found))
        linked = found[100 * shared >= percent * (sizes[x] + sizes[found] - shared)]
        if len(linked):
            label[np.isin(label, label[linked])] = label[x]
    root = {c: nodes[label == c].min() for c in np.unique(label)}
    return np.array([root[c] for c in label])


def link_documents(docs: DataFrame, percent: int = 75, text: str = "text", doc_id: str = "doc_id", block: int = 2000) -> DataFrame:
    """Per row of `docs`: `doc_id, n_shingles, component_id`.

    Two texts link when their shingle sets have a Jaccard similarity of
    `percent` or more; `component_id` is the smallest id reachable by links.
    Equal texts are looked at once. The others are found in four steps.

    1. Screen. Linked sets share some of their smallest hashes; documents
       without enough such shared ones are out. Most are.
    2. Of the remaining documents every shingle is counted, and those with
       too few shared shingles go. Linked sets also share one of their
       rarest shingles, so only these are looked at from here on.
    3. All documents with such a rare shingle in common go to the group of
       the most typical of them. Large groups are dealt into blocks.
    4. Each pair of blocks is searched for links, which are reported as one
       tree per component, never as all pairs.

    Null and blank texts have no shingles and link with nothing, not even each
    other. Rows without an id take part and have the component of their text.
    Repeated rows have one component. Texts are told apart by a 64-bit hash.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("node"))

    def screen(batches):
        import pyarrow as pa

        seen: set[int] = set()
        for batch in batches:
            out: list[tuple[int, np.ndarray, int]] = []
            for node, value in zip(batch.column("node").to_pylist(), batch.column("text"), strict=True):
                if node in seen:
                    continue
                seen.add(node)
                s = shingles(value.as_py())
                if len(s):
                    out.append((node, s[:len(s) - least_overlap(len(s), percent) + spare(len(s))], len(s)))
            if out:
                counts = [len(s) for _, s, _ in out]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([s for _, s, _ in out])), pa.array(np.repeat([n for n, _, _ in out], counts)),
                     pa.array(np.repeat([k for _, _, k in out], counts).astype(np.int32))], names=["token", "node", "n"])

    first = rows.select("node", "text").mapInArrow(screen, "token long, node long, n int")
    same = Window.partitionBy("token")
    met = (F.min("node").over(same) != F.max("node").over(same)).cast("int")
    sizes = cut_lineage(first.select("node", "n", met.alias("met")).groupBy("node").agg(
        F.max("n").alias("n"), F.sum("met").alias("met")))
    copies = cut_lineage(rows.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    partner = F.ceil(F.col("n") * percent / 100)
    likely = sizes.where(F.col("met") >= F.floor(partner / 16) + 1).join(copies, "node")

    def whole(batches):
        import pyarrow as pa

        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "tokens"])

    chosen = cut_lineage(likely.select("node", F.col("first_id").alias("doc_id")))
    # Sent to every task while it is small; beyond that the texts are shuffled to it.
    side = F.broadcast(chosen) if chosen.count() <= SENT_ROWS else chosen
    texts = rows.join(side, ["node", "doc_id"]).select("node", "text")
    # Of the copies of a text that has no id anywhere, one is enough.
    nameless = rows.where("doc_id is null").join(side.where("doc_id is null").select("node"), "node")
    texts = texts.unionByName(nameless.select("node", "text").dropDuplicates(["node"]))
    sets = cut_lineage(texts.mapInArrow(whole, "node long, tokens array<long>"))
    by_node = Window.partitionBy("node")
    need = F.ceil(F.col("n") * percent / 100)
    common = sets.select("node", F.size("tokens").alias("n"), F.explode("tokens").alias("token")).withColumn(
        "df", F.count(F.lit(1)).over(same)).where("df > 1")
    rare = common.withColumns({
        "c": F.count(F.lit(1)).over(by_node),
        "typical": F.sum(F.floor(F.log2("df") * 16)).over(by_node) / F.col("n"),
        "place": F.row_number().over(by_node.orderBy("df", "token")),
    }).where((F.col("c") >= need) & (F.col("place") <= F.col("c") - need + 1))
    centre = F.max(F.struct("typical", "node")).over(same)["node"]
    groups = rare.select("node", centre.alias("centre"), F.count(F.lit(1)).over(same).alias("k")).where("k > 1")
    groups = cut_lineage(groups.select("centre", "node").distinct())

    n_blocks = groups.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 0")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = groups.join(n_blocks, "centre").select("centre", "node", mine.alias("mine"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "centre", "node", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))

    def link(table):
        import pyarrow as pa

        nodes = table.column("node").to_numpy()
        roots = search(nodes, [np.asarray(s.values) for s in table.column("tokens")], percent)
        return pa.table({"a": pa.array(nodes), "b": pa.array(roots)})

    edges = cut_lineage(cells.join(sets, "node").groupBy("centre", "i", "j").applyInArrow(link, "a long, b long").where("a != b"))
    parts = connected_components(edges)
    smallest = parts.join(copies, "node").groupBy("root").agg(F.min("first_id").alias("component"))
    known = copies.join(parts, "node", "left").join(smallest, "root", "left").join(sizes, "node", "left").select(
        "node", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "first_id").alias("component"))
    return rows.select("doc_id", "node").join(known, "node").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
