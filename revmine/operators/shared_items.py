"""Pairs of users who share items, counted in blocks of users.

Users who share a popular item are so many pairs that a table of them is far larger
than the users' items. Here users are dealt to blocks, and two blocks are compared in
one task, which counts the shared items of a few users at a time and gives only the
pairs that share enough. What Spark moves is the items, once for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.operators.rater_weights import STEP_ROWS, id_names, id_numbers
from revmine.session import ship_package

#: About so many shared items are met in one task.
CELL_ROWS = 10_000_000


def _compare(left: pa.Table, right: pa.Table, least: int, same: bool, alike: float, each_item: bool) -> pa.Table:
    users, others, items = id_names(left["user"]), id_names(right["user"]), id_names(right["item"])
    item, other = id_numbers(right["item"], items), id_numbers(right["user"], others)
    other = other[np.argsort(item, kind="stable")]
    begins = np.concatenate(([0], np.cumsum(np.bincount(item, minlength=len(items)))))
    n_other = np.bincount(other, minlength=len(others))

    user, item = id_numbers(left["user"], users), id_numbers(left["item"], items)
    n_user = np.bincount(user, minlength=len(users))
    order = np.argsort(user, kind="stable")
    order = order[item[order] >= 0]
    user, item = user[order], item[order]
    size = begins[item + 1] - begins[item]
    ends = np.append(np.flatnonzero(np.diff(user)) + 1, len(user)) if len(user) else np.zeros(0, np.int64)
    upto = np.concatenate(([0], np.cumsum(size)))
    found, first = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0  # pairs, and how many items or which one
    while first < len(user):  # some users at a time, each with all items
        last = ends[max(np.searchsorted(upto[ends], upto[first] + STEP_ROWS, side="right") - 1, np.searchsorted(ends, first, side="right"))]
        n = size[first:last]
        at = np.repeat(begins[item[first:last]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        met = np.repeat(user[first:last], n) << 32 | other[at]
        pairs, place, shared = np.unique(met, return_inverse=True, return_counts=True)
        kept = (shared >= least) & (shared / (n_user[pairs >> 32] + n_other[pairs & 0xFFFFFFFF] - shared) >= alike)
        if same:  # both blocks have the same users, and each pair is given once
            kept &= pairs >> 32 < pairs & 0xFFFFFFFF
        if each_item:
            rows = kept[place]
            found.append((met[rows], np.repeat(item[first:last], n)[rows]))
        else:
            found.append((pairs[kept], shared[kept]))
        first = last
    pairs, shared = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"one": users.take(pa.array(pairs >> 32)), "other": others.take(pa.array(pairs & 0xFFFFFFFF)),
                     "shared": items.take(pa.array(shared)) if each_item else pa.array(shared)})


def users_sharing_items(items: DataFrame, least: int, cell_rows: int = CELL_ROWS, alike: float = 0.0, each_item: bool = False) -> DataFrame:
    """``src, dst, shared`` for all users who share at least ``least`` items; ``items`` has each ``user, item`` once.

    ``shared`` is the number of shared items or, with ``each_item``, one of them, in a
    row for each. With ``alike``, the pair's items must also have at least that Jaccard
    similarity. The blocks are so many that a task meets about ``cell_rows`` shared items.
    """
    ship_package(items.sparkSession)
    enough = items.groupBy("user").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select("user")
    items = items.where("item is not null").join(enough, "user", "left_semi").select("user", "item").persist()
    met = items.groupBy("item").agg(F.count(F.lit(1)).cast("double").alias("_n")).agg(F.sum(F.col("_n") * F.col("_n"))).first()[0] or 0
    blocks = int(np.ceil(np.sqrt(met / cell_rows))) or 1
    own = F.pmod(F.xxhash64("user"), F.lit(blocks)).cast("int")
    names = ["_left", "_right", "user", "item"]
    left = items.select(own.alias("_left"), "*").select("_left", F.explode(F.sequence("_left", F.lit(blocks - 1))), "user", "item").toDF(*names)
    right = items.select(own.alias("_right"), "*").select(F.explode(F.sequence(F.lit(0), "_right")), "_right", "user", "item").toDF(*names)

    def compare(key: tuple, one: pa.Table, other: pa.Table) -> pa.Table:
        if not len(one) or not len(other):
            shown = (one if len(one) else other)["item"].type if each_item else pa.int64()
            return pa.table({"one": pa.array([], pa.string()), "other": pa.array([], pa.string()), "shared": pa.array([], shown)})
        return _compare(one, other, least, key[0].as_py() == key[1].as_py(), alike, each_item)

    shared = items.schema["item"].dataType.simpleString() if each_item else "long"
    found = left.groupBy("_left", "_right").cogroup(right.groupBy("_left", "_right")).applyInArrow(compare, f"one string, other string, shared {shared}")
    return found.select(F.least("one", "other").alias("src"), F.greatest("one", "other").alias("dst"), "shared")
