"""Hard negatives: rows of another label that score close to an anchor's positives.

A row's score is its inner product with the anchor, in whole numbers, so ties and
limits are exact. The rows are indexed in a multiway hyperplane tree (GNAT): each
node has several split points, and a row goes to the subtree of the nearest. With
each page of a subtree, every split point beside it keeps the range of its
distances to the page's rows. A search is a window of scores. For rows x and an
anchor a, the score is (|a|^2 + |x|^2 - d(a, x)^2) / 2, so a window is a ring
around the anchor. A page is skipped if, seen from any split point, its range of
distances lies outside the ring. What is left is scored row by row, so results are
exact whatever the tree looks like.

The split points come from a sample of at most :data:`SAMPLE` rows. All rows are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.llm.textbatch import read_documents, stored
from revmine.session import ship_package

SAMPLE, SPLITS = 2_048, 16
#: Rows of a page; of a group of pages and of a block of anchors, which meet in one step.
PAGE, GROUP, BLOCK = 1_024, 8_192, 4_096
PAGE_SCHEMA = "cell int, ids array<bigint>, labels array<bigint>, vectors array<bigint>, norms array<double>, near array<double>, far array<double>"
#: Whole numbers up to this size are exact in floating point.
EXACT = 2.0**53


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers, exact as long as they fit 64 bits."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < EXACT else a @ b.T


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(float), b.astype(float)
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def split_points(sample: np.ndarray) -> list[np.ndarray]:
    """Split points of the root, then of each of its subtrees, far apart from each other."""

    def spread(rows: np.ndarray) -> np.ndarray:
        chosen, gap = [0], np.full(len(rows), np.inf)
        while len(chosen) < min(SPLITS, len(rows)):
            gap = np.minimum(gap, distances(rows, rows[chosen[-1:]])[:, 0])
            chosen.append(int(gap.argmax()))
        return rows[chosen]

    top = spread(sample)
    own = distances(sample, top).argmin(axis=1)
    return [top, *(spread(sample[own == i]) if (own == i).any() else top[i : i + 1] for i in range(len(top)))]


def pages(rows: DataFrame, tree: list[np.ndarray], cells: int) -> DataFrame:
    """The index: pages of rows of one leaf, dealt to ``cells`` groups."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * 7_919
        for batch in batches:
            ids, labels, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), len(batch))
            top = distances(vectors, tree[0])
            for branch in np.unique(own := top.argmin(axis=1)):
                at = np.flatnonzero(own == branch)
                below = distances(vectors[at], tree[1 + branch])
                for leaf in np.unique(inner := below.argmin(axis=1)):
                    held = np.flatnonzero(inner == leaf)
                    for first in range(0, len(held), PAGE):
                        page = held[first : first + PAGE]
                        seen, x = np.hstack([top[at[page]], below[page]]), vectors[at[page]]
                        norms = (x.astype(float) ** 2).sum(axis=1)
                        # the split points of the root, then those of the branch; -1 tells which branch
                        row = [number % cells, ids[at[page]], labels[at[page]], x.ravel(), [norms.min(), norms.max(), float(branch)], seen.min(axis=0), seen.max(axis=0)]
                        number += 1
                        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, KINDS, strict=True)], names=NAMES)

    return rows.mapInArrow(index, PAGE_SCHEMA)


NAMES = ["cell", "ids", "labels", "vectors", "norms", "near", "far"]
KINDS = [pa.int32(), *[pa.list_(pa.int64())] * 3, *[pa.list_(pa.float64())] * 3]


def reachable(norms: np.ndarray, near: np.ndarray, far: np.ndarray, splits: np.ndarray, squares: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which anchors may have a row of the page within their windows, by the ranges of the split points."""
    outer, inner = np.sqrt(np.maximum(squares + norms[1] - 2 * low, 0)), np.sqrt(np.maximum(squares + norms[0] - 2 * high, 0))
    # a row at distance r from a split point is between |s - r| and s + r from an anchor at distance s
    closest = np.maximum(np.maximum(splits - far, near - splits), 0).max(axis=1)
    farthest = (splits + far).min(axis=1)
    slack = 1e-6 * (1 + farthest)
    return (low <= high) & (closest <= outer + slack) & (farthest >= inner - slack)


def leading(anchor: np.ndarray, score: np.ndarray, id: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` best rows of each anchor: higher scores first, ties by the smaller id."""
    order = np.lexsort((id, -score, anchor))
    first = np.searchsorted(anchor[order], anchor[order])
    return order[np.arange(len(order)) - first < most]


def search(anchors: DataFrame, index: DataFrame, tree: list[np.ndarray], cells: int, same: bool, most: int) -> DataFrame:
    """For each row of ``anchors`` (id, slot, label, vector, low, high), the best ``most`` rows with a score from low to high.

    With ``same``, rows of the anchor's label other than itself, else rows of another label. Returns id, slot, found, score and rank.
    Blocks of anchors meet groups of pages, both of bounded size, and only the best rows of each group leave it.
    """
    blocks = -(-anchors.count() // BLOCK)

    def visit(block: pa.Table, group: pa.Table) -> pa.Table:
        own, slots, labels, low, high = (block.column(c).to_numpy() for c in ("id", "slot", "label", "low", "high"))
        found = [np.zeros(0, np.int64)] * 3
        if len(own) and len(group):
            vectors = matrix(block.column("vector").combine_chunks(), len(own))
            squares, top, floor = (vectors.astype(float) ** 2).sum(axis=1), distances(vectors, tree[0]), low.copy()
            under = {}
            columns = [group.column(c).combine_chunks() for c in NAMES[1:]]
            for i in range(len(group)):
                ids, kinds, held, norms, near, far = (c[i].values.to_numpy() for c in columns)
                branch = int(norms[2])
                if branch not in under:
                    under[branch] = np.hstack([top, distances(vectors, tree[1 + branch])])
                at = np.flatnonzero(reachable(norms, near, far, under[branch], squares, floor, high))
                scores = products(vectors[at], held.reshape(len(ids), -1))
                fits = (kinds == labels[at, None]) == same
                fits &= (ids != own[at, None]) & (scores >= floor[at, None]) & (scores <= high[at, None])
                a, x = np.nonzero(fits)
                new = [at[a], scores[a, x], ids[x]]
                best = leading(*(merged := [np.concatenate(pair) for pair in zip(found, new, strict=True)]), most)
                found = [c[best] for c in merged]
                # who has enough rows needs none below the last of them
                last = np.flatnonzero(np.bincount(found[0], minlength=len(own)) == most)
                floor[last] = found[1][np.searchsorted(found[0], last, side="right") - 1]
        return pa.table([own[found[0]], slots[found[0]], found[2], found[1]], names=["id", "slot", "found", "score"])

    spread = anchors.withColumn("block", F.pmod(F.xxhash64("id", "slot"), F.lit(blocks)).cast("int")).withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    copied = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) if blocks else index.withColumn("block", F.lit(0))
    found = spread.groupBy("block", "cell").cogroup(copied.groupBy("block", "cell")).applyInArrow(visit, "id long, slot int, found long, score long")
    order = Window.partitionBy("id", "slot").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and positive, the best rows of another label that score ``low`` to ``high`` percent of the positive.

    ``rows`` has id, label and vector (whole numbers, equally many in each);
    ``anchors`` has the ids of those rows that are anchors. An anchor's positives
    are its best other rows of the same label. Rows with a null in any of the
    three, or within the vector, take no part. Of rows that share an id, the one with
    the smallest label and vector counts. Ties go to the smaller id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score; no row where nothing fits, none for an empty table.
    """
    spark = rows.sparkSession
    ship_package(spark)
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    usable = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector")).filter(whole)
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "scored-vectors")
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()  # at most SAMPLE rows
    if not len(sample):
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    tree = split_points(matrix(sample.column(0).combine_chunks(), len(sample)))
    cells = -(-usable.count() // GROUP)
    index = stored(pages(usable, tree, cells), "vector-pages")
    chosen = usable.join(anchors.select(F.col("id").cast("long")).distinct(), "id", "left_semi")
    least, most = F.lit(-(2**60)).cast("long"), F.lit(2**60).cast("long")
    near = search(chosen.select("*", F.lit(0).alias("slot"), least.alias("low"), most.alias("high")), index, tree, cells, True, positives)
    pairs = stored(near.select("id", F.col("rank").alias("slot"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # the window in whole numbers: the percentage rounded up below and down above
    limits = [F.expr(f"(positive_score * {low} + pmod(positive_score * {-low}, 100)) div 100 as low"), F.expr(f"(positive_score * {high} - pmod(positive_score * {high}, 100)) div 100 as high")]
    windows = chosen.join(pairs, "id").select("id", "slot", "label", "vector", *limits).filter("low <= high")
    hard = search(windows, index, tree, cells, False, negatives)
    return hard.join(pairs, ["id", "slot"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth row of the embeddings, in 256ths of a component.

    Every seventh row first gets the next label, so that some rows are close to rows of another label.
    """
    rows = read_documents(spark, folder, "embeddings").filter("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    named = rows.select(F.col("vec_id").alias("id"), label.alias("label"), scaled.alias("vector"))
    return hard_negatives(named, named.filter("id % 100 = 0"))
