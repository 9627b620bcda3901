"""The unrated businesses that a factor model scores highest, for every user.

Every user meets every business, so scores are never written down: blocks of
user factors meet blocks of business factors, each of bounded size, and only a
user's best k of a block leave it. The ratings of a block's users for a block's
businesses travel with the user factors, so rated pairs are left out before the
best are chosen, and a user with many ratings is spread over the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.session import ship_package

#: Users and businesses of a block; their scores take 64 MB at once.
USERS, BUSINESSES = 2_048, 4_096


def best_scores(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """``u, i, score``: each user's k best unrated items. ``users`` has factors, and rated pairs (with an ``i``)."""
    rated = users.filter(pc.is_valid(users.column("i")))
    users = users.filter(pc.is_null(users.column("i")))
    if not len(users) or not len(items):
        return pa.table({"u": pa.array([], pa.int32()), "i": pa.array([], pa.int32()), "score": pa.array([], pa.float64())})
    u, i = (np.asarray(t.column(c)) for t, c in ((users, "u"), (items, "id")))
    factors = [np.stack(t.column("features").to_pylist()).astype(np.float64) for t in (users, items)]
    scores = factors[0] @ factors[1].T
    by_u, by_i = np.argsort(u), np.argsort(i)
    row, column = (order[np.searchsorted(ids, np.asarray(rated.column(c)), sorter=order)] for ids, order, c in ((u, by_u, "u"), (i, by_i, "i")))
    scores[row, column] = -np.inf
    # all that reach the k-th best score, so that ties are settled by id
    least = np.partition(scores, max(len(i) - k, 0), axis=1)[:, max(len(i) - k, 0)]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((i[column], -scores[row, column], row))
    row, column = row[order], column[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, column = row[best], column[best]
    return pa.table({"u": u[row], "i": i[column], "score": scores[row, column]})


def top_unrated(user_factors: DataFrame, item_factors: DataFrame, rated: DataFrame, k: int = 10) -> DataFrame:
    """``u, i, score, rank``: the k highest-scored items that each user hasn't rated, all if fewer.

    Factors are ``id, features``; ``rated`` has the pairs ``u, i`` to leave out.
    Ties go to the smaller item id. A user who rated every item has no row.
    """
    ship_package(user_factors.sparkSession)
    user_blocks, item_blocks = -(-user_factors.count() // USERS) or 1, -(-item_factors.count() // BUSINESSES) or 1
    user_block, item_block = (F.pmod(F.xxhash64(c), F.lit(n)).cast("int") for c, n in (("u", user_blocks), ("i", item_blocks)))
    users = user_factors.select(F.col("id").alias("u"), F.lit(None).cast("int").alias("i"), "features").select(
        user_block.alias("ub"), F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("ib"), "*")
    pairs = rated.select(user_block.alias("ub"), item_block.alias("ib"), "u", "i", F.lit(None).cast("array<float>").alias("features"))
    items = item_factors.withColumnRenamed("id", "i").select(
        F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("ub"), item_block.alias("ib"), F.col("i").alias("id"), "features")
    found = users.unionByName(pairs).groupBy("ub", "ib").cogroup(items.groupBy("ub", "ib")).applyInArrow(
        lambda own, others: best_scores(own, others, k), "u int, i int, score double")
    rank = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("score"), "i"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)
