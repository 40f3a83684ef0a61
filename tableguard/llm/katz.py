"""A two-word Katz language model: counted, normalised and applied on Spark.

Texts are held in chunks. A chunk lists each of its words and word pairs once
and sends the list, cut by hash, to the parts of the model. A part adds up what all
chunks ask for and answers in the same order. So a common word is as many rows
as there are chunks, and what is shuffled are packed lists, not tokens.
"""

from __future__ import annotations

from contextlib import contextmanager
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.session import cut_lineage

START, STOP = 1, 2  # stand before the first and behind the last word
DISCOUNTED = 5  # counts up to this are discounted
PART_TOKENS = 2_000_000  # tokens for each part of the model
CHUNK_TOKENS = 1_500_000  # a chunk is full when it has so many


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Within this, Spark removes the files of a shuffle as soon as its query has ended.

    All that is used again is checkpointed, so nothing is computed twice for it.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed planes of bytes, of which the high ones are mostly equal."""
    import pyarrow as pa

    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + (pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b"")


def unpack(data: bytes, kind: type) -> np.ndarray:
    import pyarrow as pa

    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Rising 64-bit keys as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def by_frequency(often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words from the most frequent down, and each place's number in that order."""
    order = np.argsort(-often, kind="stable")
    number = np.empty(len(order), np.uint32)
    number[order] = np.arange(len(order), dtype=np.uint32)
    return order, number


def encode_texts(docs: DataFrame) -> DataFrame:
    """Texts in chunks: `chunk, docs, sizes, words, often, codes, n_tokens`.

    `words` are the 64-bit hashes of the distinct words, A-Z taken as a-z, with
    START and STOP, and `often` their counts. `codes` are the tokens of all texts,
    numbered by how frequent the word is, which keeps most numbers small. `sizes`
    count the tokens of each text, of which the last is its end.
    """
    def encode(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts, first, n_tokens = [], 0, 0
            for i, value in enumerate(batch.column(2).to_pylist(), 1):
                texts.append((value or "").encode().lower().split())
                n_tokens += len(texts[-1]) + 1
                if n_tokens >= CHUNK_TOKENS or i == len(batch):
                    yield chunk(number, batch.slice(first, i - first), texts, n_tokens)
                    texts, first, n_tokens, number = [], i, 0, number + 1

    def chunk(number, rows, texts, n_tokens):
        import pyarrow as pa

        sizes = np.array([len(words) + 1 for words in texts], np.int64)
        tokens = np.full(n_tokens + 1, STOP, np.int64)
        inner = np.ones(len(tokens), bool)
        inner[np.cumsum(sizes) - 1] = inner[-1] = False
        tokens[inner] = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, n_tokens - len(texts))
        tokens[-1] = START
        words, codes, often = np.unique(tokens.view(np.uint64), return_inverse=True, return_counts=True)
        docs_ = pa.StructArray.from_arrays([rows.column(0), rows.column(1)], ["doc_id", "held_out"])
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), docs_),
            *[pa.array([x], pa.binary()) for x in (pack(sizes), pack_keys(words), pack(often), pack(by_frequency(often)[1][codes[:-1]]))],
            pa.array([n_tokens]),
        ], names=["chunk", "docs", "sizes", "words", "often", "codes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = docs.select("doc_id", "held_out", "text").mapInArrow(
        encode, f"chunk long, docs array<struct<doc_id: {kind}, held_out: boolean>>, sizes binary, words binary, often binary, codes binary, n_tokens long")
    return cut_lineage(chunks)


class Chunk:
    """The tokens of a chunk and its distinct word pairs, both as places in its lists."""

    def __init__(self, row: dict):
        self.docs, self.sizes = row["docs"], unpack(row["sizes"], np.int64)
        self.words = unpack_keys(row["words"])
        self.word = by_frequency(unpack(row["often"], np.int64))[0][unpack(row["codes"], np.uint32)]
        ends = np.cumsum(self.sizes)
        self.starts = ends - self.sizes
        before = np.r_[0, self.word[:-1]]
        before[self.starts] = np.searchsorted(self.words, np.uint64(START))
        mixed = self.words[before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.word]
        self.pairs, at, self.pair = np.unique(mixed, return_index=True, return_inverse=True)
        self.pair_before, self.pair_word = before[at], self.word[at]
        self.before = before
        trains = np.repeat([not d["held_out"] for d in self.docs], self.sizes)
        self.word_n = np.bincount(self.word[trains], minlength=len(self.words))
        self.pair_n = np.bincount(self.pair[trains], minlength=len(self.pairs))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Values of the tokens added up for each text."""
        return np.add.reduceat(values, self.starts)


def in_parts(keys: np.ndarray, parts: int) -> list[slice]:
    """Rising keys cut into ranges of equal width."""
    edges = [np.uint64((k << 64) // parts) for k in range(1, parts)]
    at = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(at, at[1:], strict=False)]


def ask(rows: DataFrame, questions, parts: int, values: int, path: str) -> DataFrame:
    """Send keyed numbers of all chunks to the parts, which return their sums to each.

    `questions(row)` gives lists of `(keys, values...)` per chunk; of three or
    more values, the last says whether the chunk wants an answer, which is 0
    otherwise. The result has `part, chunk, lists`: the answers to a chunk, and
    under no chunk the part's own `(keys, sums...)`, all packed. It is written to `path`.
    """
    def send(batches):
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                lists = questions(row)
                cut = [in_parts(keys, parts) for keys, *_ in lists]
                packed = [[x for (keys, *sums), c in zip(lists, cut, strict=True) for x in (pack_keys(keys[c[k]]), *[pack(s[c[k]]) for s in sums])]
                          for k in range(parts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(parts), pa.int32()), pa.array([row["chunk"]] * parts), pa.array(packed, pa.list_(pa.binary()))],
                    names=["part", "chunk", "lists"])

    def add(table):
        import pyarrow as pa

        chunks, packed = table.column("chunk").to_pylist(), table.column("lists").to_pylist()
        order = sorted(range(len(chunks)), key=chunks.__getitem__)  # equal sums whatever comes first
        own, answers = [], [[] for _ in order]
        for at in range(0, len(packed[0]), 1 + values):
            keys = [unpack_keys(packed[i][at]) for i in order]
            known, where = np.unique(np.concatenate(keys), return_inverse=True)
            ends = np.cumsum([len(k) for k in keys])[:-1]
            own.append(pack_keys(known))
            given = [np.concatenate([unpack(packed[i][at + v], np.float64) for i in order]) for v in range(1, 1 + values)]
            wanted = given.pop() if values > 2 else 1
            for numbers in given:
                total = np.bincount(where, numbers, len(known))
                own.append(pack(total))
                for answer, found in zip(answers, np.split(total[where] * wanted, ends), strict=True):
                    answer.append(pack(found))
        part = table.column("part")[0].as_py()
        return pa.table({
            "part": pa.array([part] * (len(order) + 1), pa.int32()), "chunk": pa.array([chunks[i] for i in order] + [None], pa.int64()),
            "lists": pa.array([*answers, own], pa.list_(pa.binary()))})

    schema = "part int, chunk long, lists array<binary>"
    summed = rows.mapInArrow(send, schema).groupBy("part").applyInArrow(add, schema)
    summed.withColumn("answers", F.col("chunk").isNotNull()).write.partitionBy("answers", "part").parquet(path)
    return rows.sparkSession.read.schema(f"{schema}, answers boolean").parquet(path)


def answers(asked: DataFrame, name: str) -> DataFrame:
    """`chunk` and its answers of all parts in order."""
    return asked.where("answers").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "lists")))["lists"].alias(name))


def joined(lists: list[list[bytes]], at: int) -> np.ndarray:
    return np.concatenate([unpack(part[at], np.float64) for part in lists])


class Discount:
    """What is left of a count after the Good-Turing discount, from how many things have each count.

    Where the counts of counts are too irregular for that estimate, as in
    small tables, half a count is taken off instead.
    """

    def __init__(self, met: dict[int, int]):
        high = (DISCOUNTED + 1) * met.get(DISCOUNTED + 1, 0) / max(met.get(1, 0), 1)
        self.left = np.arange(DISCOUNTED + 1, dtype=float)
        for r in range(1, DISCOUNTED + 1):
            ratio = (r + 1) * met.get(r + 1, 0) / (r * met[r]) if met.get(r) else 0.0
            rate = (ratio - high) / (1 - high) if high < 1 else 0.0
            self.left[r] = r * rate if 0 < rate < 1 else r - 0.5

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= DISCOUNTED, self.left[np.minimum(counts, DISCOUNTED).astype(np.int64)], counts)


def count_statistics(counted: DataFrame) -> list[dict[int, int]]:
    """How many words, and how many pairs, the training texts have so often: each count up to 6, the rest together as the sum under 0."""
    def tally(batches):
        import pyarrow as pa

        for batch in batches:
            for lists in batch.column(0).to_pylist():
                rows = []
                for kind, at in enumerate((1, 3)):
                    counts = unpack(lists[at], np.float64).astype(np.int64)
                    rows += [(kind, c, int((counts == c).sum())) for c in range(1, DISCOUNTED + 2)]
                    rows += [(kind, 0, int(counts.sum())), (kind, -1, int((counts > 0).sum()))]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=["kind", "count", "n"])

    found: list[dict[int, int]] = [{}, {}]
    for r in counted.where("not answers").select("lists").mapInArrow(tally, "kind long, count long, n long").groupBy("kind", "count").agg(
            F.sum("n").alias("n")).collect():
        found[r["kind"]][r["count"]] = r["n"]
    return found


class Model:
    """Probabilities from a chunk's counts. The model's totals are the same for all chunks."""

    def __init__(self, words: dict[int, int], pairs: dict[int, int]):
        self.total, self.distinct = words.get(0, 0), words.get(-1, 0)
        self.word_left, self.pair_left = Discount(words), Discount(pairs)
        freed = sum(words.get(r, 0) * (r - self.word_left.left[r]) for r in range(1, DISCOUNTED + 1))
        # What single words free goes to unknown words; without any discount half a count does.
        self.whole = self.total if freed >= 0.5 else self.total - freed + 0.5
        self.unknown = 1 - (self.total - freed) / self.whole

    def word_chances(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.word_left(counts) / self.whole, self.unknown)

    def shares(self, chunk: Chunk, lists: list[list[bytes]]) -> list[np.ndarray]:
        """For each word of a chunk, its share in the sums over all known words behind it: of what is left of the
        pairs' counts, and of the second words' chances. A pair counts once in all chunks together.

        The third list has 1 where `score` needs the sums: before unknown pairs,
        and where no discount behind the word is sure.
        """
        counts = joined(lists, 1)
        behind = lambda pairs: np.bincount(chunk.pair_before[pairs], minlength=len(chunk.words)) > 0
        wanted = behind(counts == 0) | ~behind(counts - self.pair_left(counts) >= 0.25)
        own = chunk.pair_n / np.maximum(counts, 1)
        chances = self.word_chances(joined(lists, 0))
        shares = [np.bincount(chunk.pair_before, own * x, len(chunk.words)) for x in (self.pair_left(counts), chances[chunk.pair_word])]
        return [*shares, wanted.astype(float)]

    def score(self, chunk: Chunk, lists: list[list[bytes]], sums: list[list[bytes]]) -> dict[str, np.ndarray]:
        """Per text, the counts and log10 probabilities of its tokens.

        A pair's probability is what is left of its count. An unknown pair hands
        over to the single word, with what the discounts behind the first word
        free divided by the chance of all words not known there. So the
        probabilities behind any word sum to one.
        """
        words, pairs = joined(lists, 0), joined(lists, 1)
        left, chance = joined(sums, 0), joined(sums, 1)
        seen = words.copy()
        seen[np.searchsorted(chunk.words, np.uint64(START))] = words[np.searchsorted(chunk.words, np.uint64(STOP))]  # one of each per text
        seen[np.searchsorted(chunk.words, np.uint64(STOP))] = 0
        whole = np.where(seen - left >= 0.25, seen, left + 0.5)
        weight = np.where(seen > 0, (1 - left / whole) / np.maximum(1 - chance, self.unknown), 1.0)
        backed_off = weight[chunk.pair_before] * self.word_chances(words)[chunk.pair_word]
        with np.errstate(divide="ignore"):
            log = np.log10(np.where(pairs > 0, self.pair_left(pairs) / whole[chunk.pair_before], backed_off))
        return {
            "n_tokens": chunk.sizes, "n_known": chunk.sums((words[chunk.word] > 0).astype(np.int64)),
            "base_score": chunk.sums(np.log10((words[chunk.word] + 1) / (self.total + self.distinct + 1))), "score": chunk.sums(log[chunk.pair])}


def score_documents(docs: DataFrame, held_out: Column, path: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Train on the rows that are not `held_out` and score all:
    `doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`.

    Null texts count as empty: one token, the end. Rows without an id train
    and are scored like others unless `held_out` says so, and so is each of
    several equal rows. The model is written under `path`, in parts by hash and apart from the
    answers to chunks: `counts` has the hashes and counts of words and of pairs, `sums` what the
    weights of first words follow from.
    """
    with shuffles_removed(docs.sparkSession):
        return _score(docs, held_out, path, text, doc_id)


def _score(docs: DataFrame, held_out: Column, path: str, text: str, doc_id: str) -> DataFrame:
    chunks = encode_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")))
    parts = max(1, -(-(chunks.agg(F.sum("n_tokens")).first()[0] or 0) // PART_TOKENS))

    def count(row):
        chunk = Chunk(row)
        return [(chunk.words, chunk.word_n.astype(float)), (chunk.pairs, chunk.pair_n.astype(float))]

    counted = ask(chunks, count, parts, 1, f"{path}/counts")
    model = Model(*count_statistics(counted))

    def weigh(row):
        chunk = Chunk(row)
        return [(chunk.words, *model.shares(chunk, row["counts"]))]

    with_counts = chunks.join(answers(counted, "counts"), "chunk")
    summed = ask(with_counts, weigh, parts, 3, f"{path}/sums")

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            docs_ = batch.column("docs")
            for i, row in enumerate(batch.to_pylist()):
                found = model.score(Chunk(row), row["counts"], row["sums"])
                own = docs_[i].values
                yield pa.RecordBatch.from_arrays(
                    [own.field(0), own.field(1), *map(pa.array, found.values()), pa.array([model.total] * len(own), pa.int64())],
                    names=["doc_id", "held_out", *found, "train_tokens"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    scored = with_counts.join(answers(summed, "sums"), "chunk").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, train_tokens long")
    return scored.select(F.col("doc_id").alias(doc_id), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
