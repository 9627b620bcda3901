"""How alike users are to the raters of the businesses to predict for them.

A business has many raters and a user's history many businesses, so a table of all
users beside all those raters, or of the ratings they share, is far larger than the
ratings. Here users and raters are both dealt to blocks, and each pair of blocks is
compared in one task, which meets the shared ratings a few users at a time and gives
only the rows asked for. What Spark moves is the ratings, once for each block. The
blocks become more as the raters to compare do, so a task's share stays the same.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmine.session import ship_package

#: About so many raters of wanted businesses are weighed in one task, and so many shared ratings at once.
CELL_ROWS, STEP_ROWS = 2_000_000, 2_000_000


class Raters(NamedTuple):
    """Raters of wanted businesses, those of a user's business together; ids are numbers in the order of the ids."""

    user_id: np.ndarray
    business_id: np.ndarray
    other_user_id: np.ndarray
    weight: np.ndarray
    deviation: np.ndarray

    def begins(self) -> np.ndarray:
        """Where the raters of each user's business begin."""
        return np.flatnonzero(np.diff(self.user_id, prepend=-1) | np.diff(self.business_id, prepend=-1))


def each_pair(raters: Raters) -> dict[str, np.ndarray]:
    """Every user and other rater once, with their weight."""
    _, first = np.unique(raters.user_id << 32 | raters.other_user_id, return_index=True)
    return {c: getattr(raters, c)[first] for c in ("user_id", "other_user_id", "weight")}


def nearest(n: int) -> Callable[[Raters], dict[str, np.ndarray]]:
    """The n raters of each user's business with the largest weight, then deviation, then the smallest id."""

    def keep(raters: Raters) -> dict[str, np.ndarray]:
        begins = raters.begins()
        sizes = np.diff(begins, append=len(raters.weight))
        order = np.lexsort((raters.other_user_id, -raters.deviation, -np.round(raters.weight, 9), np.repeat(np.arange(len(begins)), sizes)))
        kept = order[np.arange(len(order)) - np.repeat(begins, sizes) < n]
        return {c: x[kept] for c, x in raters._asdict().items()}

    return keep


def weighted_sums(raters: Raters) -> dict[str, np.ndarray]:
    """The sums of weighted deviations and of absolute weights for each user's business."""
    begins = raters.begins()
    return {"user_id": raters.user_id[begins], "business_id": raters.business_id[begins],
            "num": np.add.reduceat(raters.weight * raters.deviation, begins), "den": np.add.reduceat(np.abs(raters.weight), begins)}


def id_names(column: pa.ChunkedArray) -> pa.Array:
    """The distinct ids in order."""
    names = pc.unique(column)
    return names.take(pc.sort_indices(names))


def id_numbers(column: pa.ChunkedArray | pa.Array, names: pa.Array) -> np.ndarray:
    """The place of each value in ``names``, -1 if it isn't there."""
    return pc.fill_null(pc.index_in(column, value_set=names), -1).to_numpy().astype(np.int64)


def _compare(asked: pa.Table, ratings: pa.Table, keep: Callable[[Raters], dict[str, np.ndarray]], with_self: bool) -> pa.Table | None:
    """Weigh the raters in ``ratings`` for the users in ``asked``, which has their ratings and, without a deviation, the businesses wanted."""
    names = {"user_id": id_names(asked["user_id"]), "business_id": id_names(ratings["business_id"]), "other_user_id": id_names(ratings["user_id"])}
    business, rater, deviation = id_numbers(ratings["business_id"], names["business_id"]), id_numbers(ratings["user_id"], names["other_user_id"]), ratings["deviation"].to_numpy()
    order = np.lexsort((rater, business))
    rater, deviation = rater[order], deviation[order]
    begins = np.searchsorted(business[order], np.arange(len(names["business_id"]) + 1))

    user, item, own = id_numbers(asked["user_id"], names["user_id"]), id_numbers(asked["business_id"], names["business_id"]), asked["deviation"].to_numpy()
    order = np.lexsort((item, user))
    order = order[item[order] >= 0]
    user, item, own = user[order], item[order], own[order]
    size = begins[item + 1] - begins[item]
    upto = np.concatenate(([0], np.cumsum(size)))
    ends = np.append(np.flatnonzero(np.diff(user)) + 1, len(user))
    itself = id_numbers(names["user_id"], names["other_user_id"])

    def raters_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each of these rows once for every rater of its business, and the place of that rating."""
        n = size[rows]
        return np.repeat(rows, n), np.repeat(begins[item[rows]] - np.cumsum(n) + n, n) + np.arange(n.sum())

    found, first = [], 0
    while first < len(user):  # some users at a time, each with all of their rows
        last = ends[max(np.searchsorted(upto[ends], upto[first] + STEP_ROWS, side="right") - 1, np.searchsorted(ends, first, side="right"))]
        wanted = np.isnan(own[first:last])
        row, at = raters_of(first + np.flatnonzero(~wanted))
        pairs, place = np.unique(user[row] << 32 | rater[at], return_inverse=True)
        shared, mine, theirs = (np.bincount(place, x, minlength=len(pairs)) for x in (own[row] * deviation[at], own[row] ** 2, deviation[at] ** 2))
        both = (mine > 0) & (theirs > 0)
        weight = np.append(np.where(both, shared / np.sqrt(np.where(both, mine * theirs, 1.0)), 0.0), 0.0)
        row, at = raters_of(first + np.flatnonzero(wanted))
        if not with_self:
            other = rater[at] != itself[user[row]]
            row, at = row[other], at[other]
        if len(row):
            pair = user[row] << 32 | rater[at]
            place = np.searchsorted(pairs, pair)
            place[np.append(pairs, -1)[place] != pair] = len(pairs)  # they share no business
            found.append(keep(Raters(user[row], item[row], rater[at], weight[place], deviation[at])))
        first = last
    if not found:
        return None
    columns = {c: np.concatenate([x[c] for x in found]) for c in found[0]}
    return pa.table({c: names[c].take(pa.array(x)) if c in names else x for c, x in columns.items()})


def weigh_raters(ratings: DataFrame, wanted: DataFrame, keep: Callable[[Raters], dict[str, np.ndarray]], schema: str, with_self: bool = False) -> DataFrame:
    """For each ``user_id, business_id`` of ``wanted``, weigh the business's raters and give what ``keep`` makes of them.

    ``ratings`` has ``user_id, business_id, deviation``. A weight is the cosine of two
    users' deviations over the businesses that both rated; 0 when they share none or
    either sum of squares is 0. Raters come in several blocks, and ``keep`` sees the raters
    of a business one block at a time. ``schema`` names the columns that it gives. A user
    who rated the business is one of its raters only ``with_self``.
    """
    ship_package(ratings.sparkSession)
    ratings = ratings.select("user_id", "business_id", "deviation").where("user_id is not null and business_id is not null")
    rows = wanted.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n")).join(
        ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("_raters")), "business_id").agg(F.sum(F.col("_n") * F.col("_raters"))).first()[0] or 0
    blocks = int(np.ceil(np.sqrt(rows / CELL_ROWS))) or 1
    every, own = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int")
    asked = ratings.join(wanted.select("user_id").distinct(), "user_id", "left_semi").unionByName(
        wanted.select("user_id", "business_id", F.lit(float("nan")).alias("deviation")))
    columns = [c.split()[0] for c in schema.split(",")]

    def compare(users: pa.Table, raters: pa.Table) -> pa.Table:
        found = _compare(users, raters, keep, with_self) if len(users) and len(raters) else None
        return found.select(columns) if found is not None else pa.table({c: pa.array([], pa.string() if c.endswith("_id") else pa.float64()) for c in columns})

    names = ["_users", "_raters", *ratings.columns]
    users = asked.select(own, every, "*").toDF(*names).groupBy("_users", "_raters")
    raters = ratings.select(every, own, "*").toDF(*names).groupBy("_users", "_raters")
    return users.cogroup(raters).applyInArrow(compare, schema)
