"""Link documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

Candidates are found with many global orders of the shingles. Two sets with
similarity J start with the same shingle in a random order with probability J.
A *filter* holds three orders and passes a pair only if both sets start alike in
all three. A pair is a candidate if some filter passes it; there are so many
filters that a pair right at the threshold fails all of them with a probability
below 1e-10.

Candidates are then tested by parity sketches. A sketch has a bit for each of
many buckets that says whether an odd number of the set's shingles fall there,
so two sketches differ in at most as many bits as the sets differ in shingles.
This bound drops most pairs below the threshold and none above it. What is left
is decided on the sets themselves.

Documents with equal sets are one node of the graph. Within a group of
candidates only pairs that aren't connected yet are looked at, so a large group
of copies gives about as many links as it has members, not all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.components import components
from revmine.llm.textbatch import filled, mixed, read_documents, steps, utf8
from revmine.llm.wordcodec import LOWER, SPACE, Spans
from revmine.session import checkpoint_root

ORDERS = 3
MISSED = 1e-10


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer words than a shingle has one shingle of all its words.
    """
    data, offsets = LOWER[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    hashes = Spans(data)(starts, ends)
    full = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        full = mixed(full + hashes[k : len(full) + k])
    at = np.searchsorted(starts, offsets)
    for first, last in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if last - first >= words:
            yield np.unique(full[first : last - words + 1])
        else:
            short = np.full(min(last - first, 1), last - first, np.uint64)
            for k in range(first, last):
                short = mixed(short + hashes[k : k + 1])
            yield short


def filters(similarity: float) -> int:
    """How many filters it takes to find a pair of this similarity with a probability of 1 - MISSED."""
    return 1 if similarity >= 1 else math.ceil(math.log(MISSED) / math.log(1 - similarity**ORDERS))


def starts_alike(shingles: np.ndarray, n: int) -> np.ndarray:
    """A key for each of ``n`` filters: equal for sets that start alike in all its orders."""
    rates = mixed(np.arange(1, n * ORDERS + 1, dtype=np.uint64)) | np.uint64(1)
    first = np.fromiter(((shingles * r).min() for r in rates), np.uint64, len(rates))
    keys = np.arange(1, n + 1, dtype=np.uint64)
    for k in range(ORDERS):
        keys = mixed(keys + first[k::ORDERS])
    return keys


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of at least twice as many buckets as there are shingles, as 64-bit words."""
    size = max(64, 1 << int(2 * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def differing(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many bits a sketch differs from each row of others; the longer ones are folded to the shorter length."""
    size = min(len(one), others.shape[1])
    fold = lambda x: np.bitwise_xor.reduce(x.reshape(*x.shape[:-1], -1, size), axis=-2)
    return np.bitwise_count(fold(one) ^ fold(others)).sum(axis=1)


class Groups:
    """Which documents are connected, as far as one task knows."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, x: int) -> int:
        path = []
        while (up := self.above.get(x, x)) != x:
            path.append(x)
            x = up
        self.above.update(dict.fromkeys(path, x))
        return x

    def join(self, x: int, y: int) -> None:
        self.above[self.top(y)] = self.top(x)


def close_pairs(ids: np.ndarray, known: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray], percent: int, groups: Groups, all_pairs: bool) -> Iterator[tuple[int, int]]:
    """Pairs of one group of candidates whose sketches allow the similarity.

    ``known`` has the component that each document is in already. Of pairs that
    would connect the same documents again only the first is given, unless
    ``all_pairs``.
    """
    order = np.argsort([len(s) for s in sketches], kind="stable")
    ids, known, sizes, sketches = ids[order], known[order], sizes[order], [sketches[i] for i in order]
    lengths = np.array([len(s) for s in sketches])
    blocks = {n: np.stack([s for s in sketches if len(s) == n]) for n in np.unique(lengths).tolist()}
    before = {n: int((lengths < n).sum()) for n in blocks}
    tops = np.array([groups.top(x) for x in known.tolist()])
    for i, one in enumerate(sketches):
        for n, block in blocks.items():
            first = max(i + 1 - before[n], 0)
            rows = np.arange(first, len(block)) + before[n]
            rows = rows[tops[rows] != tops[i]]
            small, large = np.minimum(sizes[rows], sizes[i]), np.maximum(sizes[rows], sizes[i])
            rows = rows[100 * small >= percent * large]
            if not len(rows):
                continue
            most = (100 - percent) * (sizes[rows] + sizes[i]) / (100 + percent)
            for j in rows[differing(one, block[rows - before[n]]) <= most].tolist():
                if all_pairs:
                    yield int(ids[i]), int(ids[j])
                elif tops[i] != tops[j]:
                    yield int(ids[i]), int(ids[j])
                    groups.join(int(tops[i]), int(tops[j]))
                    tops[tops == tops[j]] = tops[i]


def shingle_profiles(docs: DataFrame, id: str, text: str, words: int, similarity: float) -> DataFrame:
    """One row per document: id, n_shingles, content (equal for equal sets), keys (of the filters) and sketch."""
    n = filters(similarity)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in steps(offsets):
                sets = list(shingle_sets(data, offsets[a : b + 1], words))
                content = [mixed(s).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(s, initial=np.uint64(0)).tobytes() for s in sets]
                keys = [starts_alike(s, n).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
                columns = [
                    batch.column(0)[a:b],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(content, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array([parity_sketch(s).tobytes() for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "content", "keys", "sketch"])

    rows = docs.select(F.col(id).cast("long").alias("id"), filled(text).alias("text"))
    return rows.mapInArrow(profile, "id long, n_shingles long, content binary, keys array<long>, sketch binary")


def candidate_pairs(members: DataFrame, known: DataFrame | None, percent: int, all_pairs: bool) -> DataFrame:
    """Pairs a, b that some filter passes and whose sketches allow the similarity.

    ``members`` has key, id, n_shingles and sketch. Pairs within a component of
    ``known`` (id, component) are left out.
    """
    if known is not None:
        members = members.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    else:
        members = members.withColumn("component", F.col("id"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, rest, found = Groups(), None, []

        def compare(table: pa.Table) -> None:
            key = table.column("key").to_numpy()
            at = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            ids, known, sizes = (table.column(x).to_numpy() for x in ("id", "component", "n_shingles"))
            sketches = [np.frombuffer(x, np.uint64) for x in table.column("sketch").to_pylist()]
            for i, j in zip(at[:-1], at[1:], strict=True):
                if j - i > 1:
                    found.extend(close_pairs(ids[i:j], known[i:j], sizes[i:j], sketches[i:j], percent, groups, all_pairs))

        def given() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
            found.clear()
            return out

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            key = table.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last group may go on in the next batch
            compare(table[:cut])
            rest = table[cut:]
            yield given()
        if rest is not None and rest.num_rows:
            compare(rest)
            yield given()

    dealt = members.select("key", "id", "component", "n_shingles", "sketch").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(pairs, "a long, b long").distinct()


def true_links(pairs: DataFrame, docs: DataFrame, id: str, text: str, words: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets have the similarity, decided on the sets themselves."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in steps(offsets):
                found = pa.array([s.tobytes() for s in shingle_sets(data, offsets[a : b + 1], words)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], found], names=["id", "shingles"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = ([np.frombuffer(x, np.uint64) for x in batch.column(k).to_pylist()] for k in (2, 3))
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other, strict=True)], np.int64)
            total = np.array([len(x) + len(y) for x, y in zip(one, other, strict=True)], np.int64) - both
            kept = pa.array(100 * both >= percent * total)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept)], names=["a", "b"])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col(id).cast("long").alias("id"), filled(text).alias("text")).join(needed, "id", "left_semi")
    shingles = texts.dropDuplicates(["id"]).mapInArrow(sets, "id long, shingles binary").checkpoint()
    first, second = shingles.toDF("a", "x"), shingles.toDF("b", "y")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(decide, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The component of each document in the graph of similar documents: ``id``, n_shingles, component_id.

    Two documents are linked when their shingle sets share at least ``percent``
    per cent of their union. component_id is the smallest id that links lead to.
    A null or empty text, or one of white space alone, has no shingles and is
    linked with nothing. Rows that repeat an identifier are one document whose
    text is that of any of them; rows without identifier stay alone, with a null
    component.
    """
    checkpoint_root(docs.sparkSession)
    profiles = shingle_profiles(docs, id, text, words, percent / 100).checkpoint()
    named = profiles.filter("id is not null and n_shingles > 0")
    equal = named.groupBy("content", "n_shingles").agg(F.min("id").alias("node"))
    nodes = named.join(equal, ["content", "n_shingles"]).select("id", "node", "n_shingles", "keys", "sketch")
    keyed = nodes.filter("id = node").dropDuplicates(["id"]).select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    members = keyed.join(shared, "key").join(named.dropDuplicates(["id"]).select("id", "n_shingles", "sketch"), "id").checkpoint()

    tried = candidate_pairs(members, None, percent, all_pairs=False).checkpoint()
    links = true_links(tried, docs, id, text, words, percent).checkpoint()
    known = components(links)
    # pairs that were taken as connected by a link that turned out false
    left = candidate_pairs(members, known, percent, all_pairs=True).join(tried, ["a", "b"], "left_anti").checkpoint()
    if not left.isEmpty():
        known = components(links.unionByName(true_links(left, docs, id, text, words, percent)))

    found = known.select(F.col("id").alias("node"), "component")
    component = nodes.select("id", "node").distinct().join(found, "node", "left").select("id", F.coalesce("component", "node").alias("component_id"))
    return profiles.join(component, "id", "left").select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_documents(spark, folder), words=3, percent=90)
