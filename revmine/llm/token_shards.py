"""Token ids in binary shards with constant-time access by document key.

A table of token shards is a Parquet folder, so Spark's committer and any store
that Spark can reach keep it whole. Documents lie in ascending key order. Each
row is a block of up to a few megabytes of ids:

========== =======================================================================
shard      number of the range of keys that one task wrote
start      ids in the shard before this block
first_key, smallest and largest key of the block; Parquet's statistics on them
last_key   lead a lookup to its block
keys       the keys in order, 64-bit
levels     sizes of the minimal perfect hash's levels, 32-bit
bits       the levels' bits
prints     for each slot: 32-bit fingerprint of its key
begins     for each slot: where its ids begin in the payload, 32-bit
lengths    for each slot: how many ids it has, 32-bit
width      bytes of one id, 2 or 4
payload    the ids, little-endian
========== =======================================================================

The minimal perfect hash gives every key of a block a slot of its own from three
bits a key, so the way from a key to its ids takes no search. The fingerprint
tells a stored key from a foreign one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.textbatch import filled, mixed, read_documents, steps, utf8
from revmine.llm.vocabulary import library_codec, tokenizer_path
from revmine.session import checkpoint_root

#: Key under which documents without one are stored; it sorts first, as null does.
NO_KEY = -(1 << 63)
BLOCK = "shard int, start long, first_key long, last_key long, keys binary, levels binary, bits binary, prints binary, begins binary, lengths binary, width int, payload binary"


def key_hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    return mixed(keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


class MinimalHash:
    """A bijection from distinct 64-bit keys to 0 .. n-1.

    Each level has two bits for every key that is left. A key that is alone on
    its bit sets it and is done; keys that meet go on to the next level. A key's
    slot is the number of set bits before its own.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray):
        self.levels = levels.astype(np.int64)
        self.bits = np.unpackbits(bits, count=int(self.levels.sum())).astype(bool)
        self.slots = np.cumsum(self.bits) - 1

    @staticmethod
    def build(keys: np.ndarray) -> MinimalHash:
        levels, bits = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            at = (key_hashes(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(size)
            bits.append(alone)
            keys = keys[~alone[at]]
        return MinimalHash(np.array(levels, np.int64), np.packbits(np.concatenate(bits) if bits else np.zeros(0, bool)))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that it was not built from."""
        slots, left, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist()):
            at = before + (key_hashes(keys[left], level) % np.uint64(size)).astype(np.int64)
            done = self.bits[at]
            slots[left[done]] = self.slots[at[done]]
            left, before = left[~done], before + size
        return slots


def block(shard: int, start: int, keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> dict:
    """One row of the format; ``at`` has the offset of each document's ids. Documents of one key share a slot."""
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    index = MinimalHash.build(distinct)
    slots = index(distinct)
    prints, begins, lengths = (np.zeros(len(distinct), np.uint32) for _ in range(3))
    prints[slots] = key_hashes(distinct, -1) >> np.uint64(32)
    begins[slots] = at[first]
    lengths[slots] = at[first + copies] - at[first]
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return {
        "shard": shard, "start": start, "first_key": int(keys[0]), "last_key": int(keys[-1]), "keys": keys.tobytes(),
        "levels": index.levels.astype(np.uint32).tobytes(), "bits": np.packbits(index.bits).tobytes(), "prints": prints.tobytes(),
        "begins": begins.tobytes(), "lengths": lengths.tobytes(), "width": width, "payload": ids.astype(f"<u{width}").tobytes(),
    }


class Block:
    """A block as read back."""

    def __init__(self, row: dict):
        self.keys = np.frombuffer(row["keys"], np.int64)
        self.index = MinimalHash(np.frombuffer(row["levels"], np.uint32), np.frombuffer(row["bits"], np.uint8))
        self.prints, self.begins, self.lengths = (np.frombuffer(row[x], np.uint32) for x in ("prints", "begins", "lengths"))
        self.payload = np.frombuffer(row["payload"], f"<u{row['width']}")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each key begin and how many there are; -1 and 0 for a key that the block lacks."""
        slots = self.index(keys)
        known = (slots >= 0) & (self.prints[slots] == (key_hashes(keys, -1) >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.begins[slots].astype(np.int64), -1), np.where(known, self.lengths[slots], 0)


def with_end(ids: np.ndarray, at: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the id ``end`` to each document."""
    at = at + np.arange(len(at))
    out = np.empty(at[-1], np.uint32)
    own = np.ones(len(out), bool)
    own[at[1:] - 1] = False
    out[own], out[~own] = ids, end
    return out, at


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end: int, id: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` with a tokenizers file (given as its text) and write them as token shards.

    Every document is followed by the id ``end``, an empty or null text too.
    Documents without a key are kept under :data:`NO_KEY`; documents that share
    a key lie side by side and are found together. An empty table gives an empty
    folder of shards.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, start = library_codec(tokenizer), 0
        for batch in batches:
            shard, (data, offsets) = batch.column(0), utf8(batch.column(2))
            keys = batch.column(1).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            for a, b in steps(offsets):
                ids, at = with_end(*codec(data, offsets[a : b + 1]), end)
                yield pa.RecordBatch.from_pylist([block(shard[0].as_py(), start, keys[a:b], ids, at)], schema=schema)
                start += len(ids)

    schema = pa.schema([(x.split()[0], {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]]) for x in BLOCK.split(", ")])
    ordered = (
        docs.select(F.col(id).cast("long").alias("key"), filled(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select(F.spark_partition_id().alias("shard"), "key", "text")
    )
    ordered.mapInArrow(encode, BLOCK).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """All documents of token shards: key, start (ids of all documents before it), ids (binary, unsigned 32-bit).

    Documents that share a key come as one row.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    ends = blocks.groupBy("shard").agg(F.max(F.col("start") + F.octet_length("payload") / F.col("width")).cast("long").alias("n")).collect()  # a number for each shard
    before, bases = 0, {}
    for shard, n in sorted(ends):
        bases[shard], before = before, before + n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored = Block(row)
                keys = np.unique(stored.keys)
                begins, lengths = stored.find(keys)
                ids = [stored.payload[a : a + n].astype("<u4").tobytes() for a, n in zip(begins.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(begins + row["start"] + bases[row["shard"]]), pa.array(ids, pa.binary())], names=["key", "start", "ids"])

    return blocks.mapInArrow(documents, "key long, start long, ids binary").withColumn("key", F.when(F.col("key") != NO_KEY, F.col("key")))


def find_documents(spark: SparkSession, path: str, keys: list[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents by key; keys that aren't stored are left out.

    Only blocks whose range of keys holds one of them are read.
    """
    wanted, out = np.array(sorted(set(keys)), np.int64), {}
    near = F.exists(F.lit(wanted.tolist()), lambda k: k.between(F.col("first_key"), F.col("last_key")))
    inside = (F.col("last_key") >= int(wanted[0])) & (F.col("first_key") <= int(wanted[-1]))
    for row in spark.read.schema(BLOCK).parquet(path).filter(inside & near).orderBy("shard", "start").toLocalIterator():
        stored = Block(row.asDict())
        for key, begin, n in zip(wanted.tolist(), *(x.tolist() for x in stored.find(wanted)), strict=True):
            if begin >= 0:
                ids = stored.payload[begin : begin + n].astype(np.uint32)
                out[key] = np.concatenate([out[key], ids]) if key in out else ids
    return out


def shard_contents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents of a folder as token shards, read them back, and list where each lies and its checksum."""
    with open(tokenizer_path("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as f:
        tokenizer = f.read()
    path = f"{checkpoint_root(spark)}/token-shards-{uuid.uuid4().hex}"
    write_token_shards(read_documents(spark, folder), path, tokenizer, end=2)

    return read_token_shards(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
