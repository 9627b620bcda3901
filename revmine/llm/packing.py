"""Pack tokenized documents into sequences of fixed capacity with little padding.

This is the cutting-stock problem: which combinations of lengths fill a sequence,
and how often should each be used. Only the histogram of lengths matters, so the
linear program has one row for each length class, whatever the number of
documents. Its columns are patterns (how many pieces of each class share a
sequence) and are generated when needed: a knapsack over the current prices of
the classes finds the pattern most worth adding. The solution is rounded down, a
greedy fill packs what that leaves over, and documents take their places in the
patterns by their rank within their class.

A document longer than a sequence is cut: its start fills whole sequences and
only the rest is packed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.llm.textbatch import filled, read_documents, steps, utf8
from revmine.llm.token_shards import with_end
from revmine.llm.vocabulary import library_codec, tokenizer_path
from revmine.session import checkpoint_root

CAPACITY = 4096
#: Lengths are rounded up to multiples of this for the linear program.
UNIT = 8
#: Parts into which each class is dealt to rank its documents.
PARTS = 64
PIVOTS = 1_000


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> np.ndarray:
    """How many pieces of each size make the most valuable sequence (unbounded knapsack)."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        value[r] = value[r - 1]
        fits = np.searchsorted(sizes, r, side="right")
        if fits:
            gains = value[r - sizes[:fits]] + prices[:fits]
            best = int(gains.argmax())
            if gains[best] > value[r]:
                value[r], taken[r] = gains[best], best
    pattern = np.zeros(len(sizes), np.int64)
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern


def choose_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that they hold exactly ``counts`` pieces of the ascending ``sizes``."""
    patterns = np.diag(room // sizes).astype(float)
    inverse, uses = np.diag(1 / np.diag(patterns)), counts / (room // sizes)
    for _ in range(PIVOTS if len(sizes) else 0):
        prices = inverse.sum(axis=0)
        pattern = best_pattern(sizes, prices, room)
        if pattern @ prices <= 1 + 1e-7:
            break
        moved = inverse @ pattern
        limit = np.where(moved > 1e-9, uses / np.where(moved > 1e-9, moved, 1), np.inf)
        out = int(limit.argmin())
        uses = np.maximum(uses - limit[out] * moved, 0)
        uses[out] = limit[out]
        inverse[out] /= moved[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(moved[others], inverse[out])
        patterns[:, out] = pattern
    left, chosen = counts.astype(np.int64).copy(), []
    for k in np.argsort(-uses):
        pattern = patterns[:, k].astype(np.int64)
        used = pattern > 0
        n = min(int(uses[k] + 1e-6), int((left[used] // pattern[used]).min())) if used.any() else 0
        if n > 0:
            chosen.append((pattern, n))
            left -= n * pattern
    while left.any():
        pattern, free = np.zeros(len(sizes), np.int64), room
        for c in range(len(sizes) - 1, -1, -1):
            pattern[c] = min(left[c], free // sizes[c])
            free -= pattern[c] * sizes[c]
        used = pattern > 0
        n = int((left[used] // pattern[used]).min())
        chosen.append((pattern, n))
        left -= n * pattern
    return chosen


def places(sizes: np.ndarray, chosen: list[tuple[np.ndarray, int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size: from which rank on each pattern takes its pieces, its first sequence, and its pieces a sequence."""
    out: dict[int, list[tuple[int, int, int]]] = {int(s): [] for s in sizes}
    ranks, sequence = np.zeros(len(sizes), np.int64), 0
    for pattern, n in chosen:
        for c in np.flatnonzero(pattern).tolist():
            out[int(sizes[c])].append((int(ranks[c]), sequence, int(pattern[c])))
            ranks[c] += n * pattern[c]
        sequence += n
    return {s: tuple(np.array(x) for x in zip(*rows, strict=True)) for s, rows in out.items() if rows}


def tokenize(docs: DataFrame, path: str, tokenizer: str, end: int, id: str, text: str) -> DataFrame:
    """Encode all texts once into a table below ``path``: id, print (of the text), n and ids (16 or 32 bits each)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = library_codec(tokenizer)
        for batch in batches:
            data, offsets = utf8(batch.column(2))
            for a, b in steps(offsets):
                ids, at = with_end(*codec(data, offsets[a : b + 1]), end)
                kind = "<u2" if ids.max() < 1 << 16 else "<u4"
                packed = pa.array([ids[i:j].astype(kind).tobytes() for i, j in zip(at[:-1], at[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], pa.array(np.diff(at)), packed], names=["id", "print", "n", "ids"])

    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(filled(text)).alias("print"), filled(text).alias("text"))
    rows.mapInArrow(encode, "id long, print long, n long, ids binary").write.parquet(path)
    return docs.sparkSession.read.schema("id long, print long, n long, ids binary").parquet(path)


def assign(lengths: DataFrame) -> DataFrame:
    """Pieces for documents (id, print, n): start, length, sequence_id and offset."""
    size = F.ceil(F.col("n") % CAPACITY / UNIT).cast("int")
    ranked = lengths.select("id", "print", "n", size.alias("size"), F.expr(f"n div {CAPACITY}").alias("full"), F.pmod(F.xxhash64("id", "print"), F.lit(PARTS)).alias("part"))
    parts = ranked.groupBy("size", "part").agg(F.count(F.lit(1)).alias("docs"), F.sum("full").alias("full")).checkpoint()  # at most PARTS rows for each class
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    through = Window.orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("size", "part", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("rank0"), F.coalesce(F.sum("full").over(through), F.lit(0)).alias("full0"))
    histogram = sorted((r["size"], r["docs"]) for r in parts.groupBy("size").agg(F.sum("docs").alias("docs")).collect() if r["size"])
    sizes, counts = np.array([s for s, _ in histogram], np.int64), np.array([n for _, n in histogram], np.int64)
    chosen = choose_patterns(sizes, counts, CAPACITY // UNIT)
    place, packed = places(sizes, chosen), sum(n for _, n in chosen)

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(k).to_numpy() for k in (3, 4))
            sequence = np.full(len(size), -1)
            for s in np.unique(size[size > 0]).tolist():
                own = size == s
                first, base, pieces = place[s]
                k = np.searchsorted(first, rank[own], side="right") - 1
                sequence[own] = base[k] + (rank[own] - first[k]) // pieces[k]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sequence), batch.column(5)], names=["id", "print", "n", "sequence", "full0"])

    order = Window.partitionBy("size", "part").orderBy("id", "print")
    numbered = ranked.join(F.broadcast(starts), ["size", "part"]).select(
        "id", "print", "n", F.col("size").cast("long").alias("size"), (F.col("rank0") + F.row_number().over(order) - 1).alias("rank"),
        (F.col("full0") + F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("full")).alias("full0"),
    )
    seated = numbered.mapInArrow(seat, "id long, print long, n long, sequence long, full0 long")
    within = Window.partitionBy("sequence").orderBy(F.desc("length"), "id", "print").rowsBetween(Window.unboundedPreceding, -1)
    rest = seated.filter("sequence >= 0").select(
        "id", "print", (F.col("n") - F.col("n") % CAPACITY).alias("start"), (F.col("n") % CAPACITY).alias("length"), "sequence"
    )
    rest = rest.select("id", "print", "start", "length", F.col("sequence").alias("sequence_id"), F.coalesce(F.sum("length").over(within), F.lit(0)).alias("offset"))
    whole = seated.filter(f"n >= {CAPACITY}").select("id", "print", "full0", F.explode(F.sequence(F.lit(0), F.expr(f"n div {CAPACITY} - 1"))).alias("k"))
    whole = whole.select("id", "print", (F.col("k") * CAPACITY).alias("start"), F.lit(CAPACITY).cast("long").alias("length"), (packed + F.col("full0") + F.col("k")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return rest.unionByName(whole)


def pack_documents(docs: DataFrame, tokenizer: str, end: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most :data:`CAPACITY` ids.

    Each document is followed by the id ``end``, an empty or null text too.
    Returns one row per piece: ``id``, start (its document's ids before it),
    length, ids (binary, unsigned 32-bit little-endian), doc_tokens,
    sequence_id and offset in the sequence. Rows that repeat both identifier and
    text are one document and are packed once. An empty table gives no pieces.
    """
    path = f"{checkpoint_root(docs.sparkSession)}/packed-tokens-{uuid.uuid4().hex}"
    tokens = tokenize(docs, path, tokenizer, end, id, text)
    seats = assign(tokens.select("id", "print", "n").distinct())
    pieces = seats.groupBy("id", "print").agg(F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, n, ids, pieces in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(ids, f"<u{len(ids) // n}")
                for p in pieces:
                    rows.append((id_, p["start"], p["length"], ids[p["start"] : p["start"] + p["length"]].astype("<u4").tobytes(), n, p["sequence_id"], p["offset"]))
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary() if k == 3 else pa.int64()) for k in range(7)], names=names)

    joined = tokens.join(pieces, ["id", "print"]).dropDuplicates(["id", "print"]).select("id", "n", "ids", "pieces")
    out = joined.mapInArrow(cut, "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return out.withColumn("id", F.when(F.col("id") != -(1 << 63), F.col("id"))).withColumnRenamed("id", id)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the word-level vocabulary and give each piece's place and checksum."""
    with open(tokenizer_path("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as f:
        packed = pack_documents(docs, f.read(), end=2)

    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder into training sequences."""
    return packed_pieces(read_documents(spark, folder))
