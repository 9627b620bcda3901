"""Remove passages that occur more than once, found with a sparse suffix array.

A passage is any string of ``length`` bytes. For each passage the text offers one
*anchor*: among the 64-byte strings inside, the one with the smallest hash.
Equal passages have their anchors at the same place, so it is enough to sort the
suffixes that begin at anchors, about one in seventy, instead of all suffixes.
An anchor whose 64 bytes occur only once can't lie in a repeated passage and
isn't sorted at all.

The sort is a distributed merge sort that knows common prefixes. Each task sorts
its suffixes into runs and writes each suffix without what it shares with the one
before (front coding). Runs meet by the hash of their first 64 bytes; a loser
tree merges them and compares two suffixes only beyond the prefix that both are
known to share with the last suffix taken. This gives the suffixes in order with
the length of the prefix that neighbours share.

A passage that begins ``back`` bytes before its anchor is repeated if another
suffix shares its first ``length - back`` bytes and has the same ``back`` bytes
before it. That is decided for all suffixes at once, for one ``back`` after the
other, by refining the classes of equal bytes before the anchors.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.textbatch import filled, mixed, packed_length, packed_texts, read_documents, steps, stored, unpacked
from revmine.llm.wordcodec import POWERS
from revmine.session import checkpoint_root, ship_package

GRAM = 64
#: Suffixes that meet in one bucket, on average, and bytes that a task collects before it writes its runs.
BUCKET, RUN_BYTES = 50_000, 64_000_000
RUN = "bucket int, shared binary, ends binary, tails binary, heads binary, befores binary, copies binary, ids binary, prints binary, places binary"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    up, down = POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    n = max(0, len(data) - GRAM + 1)
    return mixed((sums[GRAM : GRAM + n] - sums[:n]) * down[:n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place and hash of each anchor, and the first and last start of a passage that has it."""
    hashes = gram_hashes(data)
    window = length - GRAM + 1
    none = np.zeros(0, np.int64)
    if len(hashes) < window:
        return none, none.view(np.uint64), none, none
    # the upper half of the hash and the position, so that the leftmost of equal hashes is taken
    least, width = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(hashes) - window + 1], least[window - width :])
    change = np.zeros(len(least) + 1, np.int8)
    whole = np.flatnonzero(np.diff(offsets) >= length)
    change[offsets[whole]] += 1
    np.add.at(change, offsets[whole + 1] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(change[:-1]))
    if not len(starts):
        return none, none.view(np.uint64), none, none
    place = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1))))
    last = np.append(first[1:], len(starts)) - 1
    return place[first], hashes[place[first]], starts[first], starts[last]


def shared_prefix(x: bytes, y: bytes, known: int = 0) -> int:
    """How many bytes two strings share from the start, given that they share ``known``."""
    n = min(len(x), len(y))
    while known < n and x[known : known + 16] == y[known : known + 16]:
        known += 16
    known = min(known, n)
    while known < n and x[known] == y[known]:
        known += 1
    return known


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs: yields run, place in the run, and the prefix shared with the suffix before.

    Each run is given as its strings and the prefix that each shares with the one
    before. In the tree every suffix carries the prefix that it shares with the
    last winner it met. The one that shares more comes first; only if both share
    the same are they compared, and only beyond it.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    place, head = [0] * size, [runs[k][0][0] if k < len(runs) and runs[k][0] else None for k in range(size)]
    shared, losers = [0] * size, [0] * (2 * size)

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = shared_prefix(x, y, shared[a])
        if len(x) == n or (len(y) > n and x[n] < y[n]):
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    while head[best] is not None:
        yield best, place[best], shared[best]
        strings, prefixes = runs[best]
        place[best] += 1
        if place[best] < len(strings):
            head[best], shared[best] = strings[place[best]], prefixes[place[best]]
        else:
            head[best] = None
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def coded_runs(found: dict[int, dict[tuple[bytes, bytes], list[tuple[int, int, int]]]]) -> Iterator[dict]:
    """The sorted, front-coded run of each bucket, its bytes compressed for the shuffle."""
    for bucket, suffixes in found.items():
        order = sorted(suffixes)
        shared = [0, *(shared_prefix(a[0], b[0]) for a, b in zip(order, order[1:]))]
        refs = [ref for key in order for ref in suffixes[key]]
        tails = [key[0][n:] for key, n in zip(order, shared, strict=True)]
        yield {
            "bucket": bucket, "shared": np.array(shared, np.uint32).tobytes(), "ends": np.cumsum([len(t) for t in tails], dtype=np.uint32).tobytes(), "tails": zlib.compress(b"".join(tails), 1),
            "heads": zlib.compress(b"".join(key[1] for key in order), 1), "befores": np.array([len(key[1]) for key in order], np.uint32).tobytes(), "copies": np.array([len(suffixes[key]) for key in order], np.uint32).tobytes(),
            **{name: np.array([r[k] for r in refs], np.int64).tobytes() for k, name in enumerate(("ids", "prints", "places"))},
        }


class Bucket:
    """All runs of one bucket."""

    def __init__(self):
        self.runs, self.heads, self.refs = [], [], []

    def add(self, row: dict) -> None:
        shared, ends, befores, copies = (np.frombuffer(row[x], np.uint32).tolist() for x in ("shared", "ends", "befores", "copies"))
        tails, heads = zlib.decompress(row["tails"]), zlib.decompress(row["heads"])
        strings, last, begin = [], b"", 0
        for n, end in zip(shared, ends, strict=True):
            last = last[:n] + tails[begin:end]
            strings.append(last)
            begin = end
        at = np.cumsum([0, *befores]).tolist()
        self.runs.append((strings, shared))
        self.heads.append([heads[a:b] for a, b in zip(at[:-1], at[1:], strict=True)])
        refs = np.stack([np.frombuffer(row[x], np.int64) for x in ("ids", "prints", "places")], axis=1)
        self.refs.append((np.cumsum([0, *copies]), refs))

    def repeats(self, length: int) -> np.ndarray:
        """id, print, start and end of stretches of text that repeated passages cover."""
        order = list(merge_runs(self.runs))
        shared = np.array([x[2] for x in order])
        sizes = np.array([len(self.runs[r][0][i]) for r, i, _ in order])
        heads = [self.heads[r][i] for r, i, _ in order]
        before = np.array([len(h) for h in heads])
        several = np.array([self.refs[r][0][i + 1] - self.refs[r][0][i] > 1 for r, i, _ in order])
        turned = np.zeros((len(heads), before.max(initial=0)), np.uint8)
        for k, h in enumerate(heads):
            turned[k, : len(h)] = np.frombuffer(h, np.uint8)[::-1]
        same, since, out = np.zeros(len(heads), np.int64), np.full(len(heads), -1), []
        for back in range(before.max(initial=0) + 2):
            here = (before >= back) & (sizes >= length - back)
            if 0 < back <= turned.shape[1]:
                same = np.unique(same * 256 + turned[:, back - 1], return_inverse=True)[1]
            group = np.cumsum(shared < length - back)[here] * len(heads) + same[here]
            _, which, n = np.unique(group, return_inverse=True, return_counts=True)
            repeated = np.zeros(len(heads), bool)
            repeated[here] = (n[which] > 1) | several[here]
            over = np.flatnonzero(~repeated & (since >= 0))
            out += zip(over.tolist(), (since[over]).tolist(), [back - 1] * len(over), strict=True)
            since = np.where(repeated, np.where(since < 0, back, since), -1)
        rows = [np.zeros((0, 4), np.int64)]
        for k, least, most in out:
            run, i, _ = order[k]
            at, refs = self.refs[run]
            mine = refs[at[i] : at[i + 1]]
            rows.append(np.column_stack([mine[:, :2], mine[:, 2] - most, mine[:, 2] - least + length]))
        return np.concatenate(rows)


def repeated_stretches(texts: DataFrame, length: int) -> DataFrame:
    """For each packed text (id, print) with repeated passages: the stretches they cover, as starts and ends."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column(2).to_pylist()
            for a, b in steps(np.cumsum([0, *map(packed_length, packed)])):
                own = [unpacked(x) for x in packed[a:b]]
                at = np.cumsum([0, *map(len, own)])
                place, key, _, _ = anchors(np.frombuffer(b"".join(own), np.uint8), at, length)
                row = np.searchsorted(at, place, side="right") - 1
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                new = np.flatnonzero(np.concatenate((np.ones(min(1, len(row)), bool), (row[1:] != row[:-1]) | (key[1:] != key[:-1]))))
                times = np.diff(np.append(new, len(row)))
                owner = pa.array(row[new] + a)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(key[new].view(np.int64)), pa.array(times)], names=["id", "print", "key", "n"])

    found = texts.mapInArrow(keys, "id long, print long, key long, n long")
    shared = found.groupBy("key").agg(F.sum("n").alias("total")).filter("total > 1").checkpoint()
    total = shared.agg(F.sum("total")).first()[0] or 0
    buckets = int(total // BUCKET + 1)
    wanted = found.select("id", "print", "key").join(shared.select("key"), "key").groupBy("id", "print").agg(F.collect_list("key").alias("keys"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = defaultdict(lambda: defaultdict(list)), 0
        for batch in batches:
            for id, print_, packed, alive in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3), strict=True):
                text = unpacked(packed)
                place, key, first, last = anchors(np.frombuffer(text, np.uint8), np.array([0, len(text)]), length)
                kept = np.isin(key.view(np.int64), alive.values.to_numpy())
                for at, bucket, low, high in zip(place[kept].tolist(), (key[kept] % np.uint64(buckets)).tolist(), first[kept].tolist(), last[kept].tolist(), strict=True):
                    found[bucket][text[at : high + length], text[low:at]].append((id, print_, at))
                    size += length + 100
                if size > RUN_BYTES:
                    yield from (pa.RecordBatch.from_pylist([x], schema=schema) for x in coded_runs(found))
                    found.clear()
                    size = 0
        yield from (pa.RecordBatch.from_pylist([x], schema=schema) for x in coded_runs(found))

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, now, bucket = ["id", "print", "first", "last"], None, Bucket()
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] != now and bucket.runs:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in bucket.repeats(length).T], names=names)
                    bucket = Bucket()
                now = row["bucket"]
                bucket.add(row)
        if bucket.runs:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in bucket.repeats(length).T], names=names)

    schema = pa.schema([("bucket", pa.int32()), *((x.split()[0], pa.binary()) for x in RUN.split(", ")[1:])])
    sorted_runs = texts.join(wanted, ["id", "print"]).select("id", "print", "text", "keys").mapInArrow(runs, RUN)
    met = sorted_runs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(repeats, "id long, print long, first long, last long")
    return met.groupBy("id", "print").agg(F.collect_list(F.struct("first", "last")).alias("stretches"))


def without_repeats(docs: DataFrame, length: int = 200, id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Remove every byte that a repeated passage covers: ``id``, n_bytes, n_removed, n_spans, kept (binary).

    The columns named in ``carry`` come along in a struct named carried.

    A passage is repeated if its ``length`` bytes also begin anywhere else, in
    another text or in the same one, overlapping or not; all of its occurrences
    go. What repeats is judged on the texts as given. kept may end or begin
    within a character. Null texts are empty, and texts shorter than ``length``
    stay whole. Rows with the same identifier (or none) and the same text are
    taken as one document that came twice, not as each other's copies; each has
    its row in the result.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    name, content = F.col(id).cast("long"), filled(text)
    # 96 bits tell documents apart, with or without an id
    rows = docs.select(F.xxhash64(name, content).alias("id"), F.crc32(content.cast("binary")).alias("print"), name.alias("name"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"), content.alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed_texts(batch.column(4))], names=batch.schema.names)

    carried = f"carried {rows.schema['carried'].dataType.simpleString()}"
    rows = rows.mapInArrow(pack, f"id long, print long, name long, {carried}, text binary")
    once = stored(rows.select("id", "print", "text").dropDuplicates(["id", "print"]), "different-texts")
    stretches = repeated_stretches(once, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                own = np.frombuffer(unpacked(packed), np.uint8)
                change = np.zeros(len(own) + 2, np.int64)
                if found:
                    np.add.at(change, [x["first"] + 1 for x in found], 1)
                    np.add.at(change, [x["last"] + 1 for x in found], -1)
                covered = np.cumsum(change)[: len(own) + 1] > 0
                gone = covered[1:]
                out.append((len(own), int(gone.sum()), int((gone & ~covered[:-1]).sum()), own[~gone].tobytes()))
            columns = [pa.array([x[k] for x in out], pa.int64() if k < 3 else pa.binary()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, batch.column(3)], names=["id", "n_bytes", "n_removed", "n_spans", "kept", "carried"])

    joined = rows.join(stretches, ["id", "print"], "left").select("name", "text", "stretches", "carried")
    out = joined.mapInArrow(cut, f"id long, n_bytes long, n_removed long, n_spans long, kept binary, {carried}")
    return out.select(F.col("id").alias(id), "n_bytes", "n_removed", "n_spans", "kept", *(["carried"] if carry else []))


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere in passages of 200 bytes, and the digest of what is left."""
    return without_repeats(read_documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
