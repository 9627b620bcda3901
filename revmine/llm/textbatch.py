"""Text columns as NumPy arrays, and small helpers every text operator uses.

Arrow hands a text column to Python as one buffer of UTF-8 bytes and one of
offsets. The vectorised operators work on these buffers directly, a few
megabytes at a time, so a task's memory does not depend on how many rows its
partition holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.session import checkpoint_root, ship_package

#: Bytes of text that a vectorised step handles at once. One longer text is handled alone.
STEP_BYTES = 500_000


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of a folder; Spark reads the path, whatever store it is in."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write rows as a table in the checkpoint folder and read them from there.

    Like a checkpoint, this cuts the lineage and survives lost executors, but the
    rows are computed once instead of twice, and are compressed.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def filled(text: str) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets into them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets.astype(np.int64)


def packed_texts(column: pa.Array) -> pa.Array:
    """Each text compressed on its own, behind its length; this takes a third less room in a shuffle than plain text."""
    data, offsets = utf8(column)
    codec = pa.Codec("zstd", 3)
    return pa.array([int(b - a).to_bytes(8, "little") + codec.compress(data[a:b], asbytes=True) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())


def packed_length(text: bytes) -> int:
    """How many bytes a packed text has when unpacked."""
    return int.from_bytes(text[:8], "little")


def unpacked(text: bytes) -> bytes:
    """The text that ``packed_texts`` compressed, in UTF-8."""
    return pa.Codec("zstd").decompress(memoryview(text)[8:], packed_length(text), asbytes=True)


def steps(offsets: np.ndarray, most: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each, or of one row that is longer."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x
