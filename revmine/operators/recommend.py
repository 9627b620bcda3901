"""Rating prediction: ALS, user-based and item-based collaborative filtering.

Inputs are cleaned ratings ``user_id, business_id, stars`` (one per pair):
``train`` to learn from and ``test`` holding the pairs to predict with their
true stars. A test pair is *warm* when its user and its business both occur
in training.

User-based filtering compares each test user with the raters of the test
business, block by block of users (see :mod:`revmine.operators.rater_weights`).
Item-based filtering compares the test business with the test user's other
businesses. Their co-rating sums come from a join of each user's own ratings.

Item weights are Pearson correlations over co-raters *other than* the active
user. The moment sums of a business pair are computed once over all
co-raters; when the active user rated both businesses their terms are
subtracted. With whole-number stars all sums are exact integers in doubles,
so zero variances are detected exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmine.functions.columns import clamp, round9
from revmine.operators.rater_weights import each_pair, nearest, weigh_raters, weighted_sums
from revmine.operators.similarity import index_ids

COLD_DEFAULT = 3.0


# --------------------------------------------------------------------------
# Shared pieces
# --------------------------------------------------------------------------

def user_means(train: DataFrame) -> DataFrame:
    """``user_id, n, mean_stars`` over training ratings."""
    return train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"))


def business_means(train: DataFrame) -> DataFrame:
    """``business_id, n, mean_stars`` over training ratings."""
    return train.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"))


def center_ratings(train: DataFrame) -> DataFrame:
    """``user_id, business_id, stars, deviation``: stars minus the user's mean.

    The deviation is exactly 0 for a rating equal to the mean: whether it is gets
    decided in decimals, since a mean of fractional stars is rarely exact.
    """
    exact = F.col("stars").cast("decimal(18,6)")
    means = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum(exact).alias("_sum"), F.avg("stars").alias("_mean"))
    deviation = F.when(exact * F.col("_n") == F.col("_sum"), F.lit(0.0)).otherwise(F.col("stars") - F.col("_mean"))
    return train.join(means, "user_id").select("user_id", "business_id", "stars", deviation.alias("deviation"))


def cold_start_split(train: DataFrame, test: DataFrame) -> DataFrame:
    """Each test pair with ``status`` (warm / unseen_user / unseen_business / unseen_both) and ``in_training``."""
    users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    items = train.select("business_id").distinct().withColumn("_i", F.lit(True))
    known = train.select("user_id", "business_id").withColumn("_p", F.lit(True))
    joined = (
        test.select("user_id", "business_id")
        .join(users, "user_id", "left")
        .join(items, "business_id", "left")
        .join(known, ["user_id", "business_id"], "left")
    )
    status = (
        F.when(F.col("_u").isNull() & F.col("_i").isNull(), "unseen_both")
        .when(F.col("_u").isNull(), "unseen_user")
        .when(F.col("_i").isNull(), "unseen_business")
        .otherwise("warm")
    )
    return joined.select(
        "user_id", "business_id", status.alias("status"), F.coalesce(F.col("_p"), F.lit(False)).alias("in_training")
    )


def warm_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test pairs whose user and business both occur in training."""
    return (
        test.select("user_id", "business_id")
        .join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("business_id").distinct(), "business_id", "left_semi")
    )


def prediction_error(predictions: DataFrame, truth: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """One row ``n, mse, rmse`` over the pairs present in both frames."""
    diff = predictions.join(truth.select("user_id", "business_id", F.col("stars").alias("_truth")),
                            ["user_id", "business_id"])
    return diff.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col(prediction_col) - F.col("_truth"), 2)).alias("mse"),
    ).withColumn("rmse", F.sqrt("mse"))


# --------------------------------------------------------------------------
# ID vocabulary and ALS
# --------------------------------------------------------------------------

def id_vocabulary(train: DataFrame, test: DataFrame) -> DataFrame:
    """``kind, id, idx``: dense int codes per kind over training and test ids, in sorted order."""
    both = train.select("user_id", "business_id").unionByName(test.select("user_id", "business_id"))
    users = index_ids(both.select(F.col("user_id").alias("id")), "id").select(
        F.lit("user").alias("kind"), "id", F.col("idx").cast("int"))
    items = index_ids(both.select(F.col("business_id").alias("id")), "id").select(
        F.lit("business").alias("kind"), "id", F.col("idx").cast("int"))
    return users.unionByName(items)


def encode(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add the codes ``u`` and ``i`` of each row's user and business."""
    u = vocab.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("u"))
    i = vocab.where(F.col("kind") == "business").select(F.col("id").alias("business_id"), F.col("idx").alias("i"))
    return df.join(u, "user_id").join(i, "business_id")


def decode(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add the ids ``user_id`` and ``business_id`` to rows with the codes ``u`` and ``i``."""
    users = vocab.where(F.col("kind") == "user").select(F.col("idx").alias("u"), F.col("id").alias("user_id"))
    items = vocab.where(F.col("kind") == "business").select(F.col("idx").alias("i"), F.col("id").alias("business_id"))
    return df.join(users, "u").join(items, "i")


@dataclass
class FactorModel:
    """An ALS model with the per-user offsets its ratings were centred by (or none)."""

    als: object
    offsets: DataFrame | None


def train_als(train: DataFrame, vocab: DataFrame, rank: int = 5, iterations: int = 10, reg: float = 0.3,
              seed: int = 0, center_users: bool = False) -> FactorModel:
    """Explicit-feedback ALS on the encoded training ratings.

    With ``center_users`` the factors model each rating's
    deviation from its user's mean and a score adds the mean back: a
    user-bias plus factor model. On sparse ratings the factors alone, shrunk
    by the regularisation, fall below the user-mean baseline; with the
    offset they improve on it.
    """
    from pyspark.ml.recommendation import ALS

    blocks = max(train.sparkSession.sparkContext.defaultParallelism, 10)
    ratings = train
    offsets = None
    if center_users:
        offsets = user_means(train).select("user_id", F.col("mean_stars").alias("_offset"))
        ratings = train.join(offsets, "user_id").withColumn("stars", F.col("stars") - F.col("_offset"))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="u", itemCol="i",
              ratingCol="stars", coldStartStrategy="drop", nonnegative=False,
              numUserBlocks=blocks, numItemBlocks=blocks)
    return FactorModel(als.fit(encode(ratings, vocab).select("u", "i", "stars")), offsets)


def als_factors(model: FactorModel, vocab: DataFrame) -> DataFrame:
    """``kind, id, features``: the learnt factors, decoded to the original ids."""
    u = vocab.where(F.col("kind") == "user").select("kind", "id", F.col("idx").alias("_id"))
    i = vocab.where(F.col("kind") == "business").select("kind", "id", F.col("idx").alias("_id"))
    users = model.als.userFactors.withColumnRenamed("id", "_id").join(u, "_id").select("kind", "id", "features")
    items = model.als.itemFactors.withColumnRenamed("id", "_id").join(i, "_id").select("kind", "id", "features")
    return users.unionByName(items)


def predict_als(model: FactorModel, pairs: DataFrame, vocab: DataFrame, clamp_scores: bool = True) -> DataFrame:
    """``user_id, business_id, prediction`` for pairs whose user and business were trained."""
    scored = model.als.transform(encode(pairs.select("user_id", "business_id"), vocab))
    pred = F.col("prediction").cast("double")
    if model.offsets is not None:
        scored = scored.join(model.offsets, "user_id")
        pred = pred + F.col("_offset")
    return scored.select("user_id", "business_id", (clamp(pred) if clamp_scores else pred).alias("prediction"))


# --------------------------------------------------------------------------
# User-based collaborative filtering
# --------------------------------------------------------------------------

def _user_cf_targets(train: DataFrame, test: DataFrame) -> DataFrame:
    """Warm test pairs that are not training ratings: the ones neighbours predict."""
    return warm_pairs(train, test).join(train.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")


def user_similarity(train: DataFrame, test: DataFrame) -> DataFrame:
    """``user_id, other_user_id, weight`` for each test user and each rater of a business to predict.

    The weight is the cosine of centred ratings over co-rated businesses, 0 when the
    two share no business or either sum of squares is 0.
    """
    dev = center_ratings(train).persist()
    return weigh_raters(dev, _user_cf_targets(train, test), each_pair, "user_id string, other_user_id string, weight double")


def user_neighbours(train: DataFrame, test: DataFrame, n: int = 30) -> DataFrame:
    """Top n raters of each target business by signed weight (then deviation, then id)."""
    dev = center_ratings(train).persist()
    best = weigh_raters(dev, _user_cf_targets(train, test), nearest(n),
                        "user_id string, business_id string, other_user_id string, weight double, deviation double")
    order = Window.partitionBy("user_id", "business_id").orderBy(
        round9(F.col("weight")).desc(), F.col("deviation").desc(), F.col("other_user_id").asc()
    )
    return best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n).select(
        "user_id", "business_id", F.col("other_user_id").alias("neighbour_id"), "weight", "deviation", "rank")


def predict_user_cf(train: DataFrame, test: DataFrame, n: int = 30) -> DataFrame:
    """User-based predictions for every test pair.

    The first rule that applies: both unseen, 3.0; business unseen, the
    user's mean; user unseen, the business's mean; pair rated in training,
    that rating; otherwise the user's mean plus the weighted deviations of
    the n most similar raters, clamped to [1, 5] (the mean when the weights
    sum to 0).
    """
    sums = user_neighbours(train, test, n).groupBy("user_id", "business_id").agg(
        F.sum(F.col("weight") * F.col("deviation")).alias("_num"), F.sum(F.abs(F.col("weight"))).alias("_den"))
    return _combine_user_rules(train, test, sums, clamp_result=True, known_rule=True)


def predict_user_cf_all(train: DataFrame, test: DataFrame) -> DataFrame:
    """User-based predictions over every rater, unclamped, 3.0 for any cold pair.

    A user who rated the target business counts as their own neighbour.
    """
    dev = center_ratings(train).persist()
    parts = weigh_raters(dev, warm_pairs(train, test), weighted_sums, "user_id string, business_id string, num double, den double", with_self=True)
    sums = parts.groupBy("user_id", "business_id").agg(F.sum("num").alias("_num"), F.sum("den").alias("_den"))
    return _combine_user_rules(train, test, sums, clamp_result=False, known_rule=False)


def _combine_user_rules(train: DataFrame, test: DataFrame, sums: DataFrame, clamp_result: bool,
                        known_rule: bool) -> DataFrame:
    um = user_means(train).select("user_id", F.col("mean_stars").alias("_mu"))
    bm = business_means(train).select("business_id", F.col("mean_stars").alias("_mi"))
    known = train.select("user_id", "business_id", F.col("stars").alias("_known"))
    joined = (
        test.select("user_id", "business_id")
        .join(um, "user_id", "left")
        .join(bm, "business_id", "left")
        .join(known, ["user_id", "business_id"], "left")
        .join(sums, ["user_id", "business_id"], "left")
    )
    cf = F.when(F.col("_den") > 0, F.col("_mu") + F.col("_num") / F.col("_den")).otherwise(F.col("_mu"))
    if clamp_result:
        cf = clamp(cf)
    if known_rule:
        pred = (
            F.when(F.col("_mu").isNull() & F.col("_mi").isNull(), F.lit(COLD_DEFAULT))
            .when(F.col("_mi").isNull(), F.col("_mu"))
            .when(F.col("_mu").isNull(), F.col("_mi"))
            .when(F.col("_known").isNotNull(), F.col("_known"))
            .otherwise(cf)
        )
    else:
        pred = F.when(F.col("_mu").isNull() | F.col("_mi").isNull(), F.lit(COLD_DEFAULT)).otherwise(cf)
    return joined.select("user_id", "business_id", pred.cast("double").alias("prediction"))


# --------------------------------------------------------------------------
# Item-based collaborative filtering
# --------------------------------------------------------------------------

def _item_terms(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per warm pair (u, i) and other business j rated by u: moment sums over co-raters except u.

    Columns ``user_id, business_id, other_business_id, stars`` (u's rating of
    j), ``_n, _sx, _sy, _sxx, _syy, _sxy`` with x the rating of i and y of j.
    """
    warm = warm_pairs(train, test)
    mine = train.select("user_id", F.col("business_id").alias("other_business_id"), "stars")
    uj = warm.join(mine, "user_id").where(F.col("other_business_id") != F.col("business_id"))
    # a business has many more raters than a user has ratings, so co-raters are met user by user
    x = train.select("business_id", F.col("user_id").alias("_w"), F.col("stars").alias("_x")).join(
        warm.select("business_id").distinct(), "business_id", "left_semi")
    y = train.select(F.col("business_id").alias("other_business_id"), F.col("user_id").alias("_w"),
                     F.col("stars").alias("_y"))
    moments = (
        x.join(y, "_w").where(F.col("other_business_id") != F.col("business_id"))
        .groupBy("business_id", "other_business_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("_n0"),
            F.sum("_x").alias("_sx0"), F.sum("_y").alias("_sy0"),
            F.sum(F.col("_x") * F.col("_x")).alias("_sxx0"), F.sum(F.col("_y") * F.col("_y")).alias("_syy0"),
            F.sum(F.col("_x") * F.col("_y")).alias("_sxy0"),
        )
    )
    own = train.select("user_id", "business_id", F.col("stars").alias("_rui"))
    joined = uj.join(moments, ["business_id", "other_business_id"], "left").join(own, ["user_id", "business_id"], "left")
    # The active user's own terms, when they rated both businesses (they always rated j).
    has = F.col("_rui").isNotNull()
    x_u = F.when(has, F.col("_rui")).otherwise(F.lit(0.0))
    y_u = F.when(has, F.col("stars")).otherwise(F.lit(0.0))
    one = F.when(has, F.lit(1.0)).otherwise(F.lit(0.0))

    def less(col: str, term: Column) -> Column:
        return F.coalesce(F.col(col), F.lit(0.0)) - term

    return joined.select(
        "user_id", "business_id", "other_business_id", "stars",
        less("_n0", one).alias("_n"), less("_sx0", x_u).alias("_sx"), less("_sy0", y_u).alias("_sy"),
        less("_sxx0", x_u * x_u).alias("_sxx"), less("_syy0", y_u * y_u).alias("_syy"),
        less("_sxy0", x_u * y_u).alias("_sxy"),
    )


FLAT = 1e-11


def _pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """0 with no co-rater, null when a variance is 0, else the correlation.

    Equal fractional stars leave a rounding error instead of 0. It is far below
    ``FLAT`` of the sum of squares, which any true variance exceeds.
    """
    varx = n * sxx - sx * sx
    vary = n * syy - sy * sy
    cov = n * sxy - sx * sy
    return (
        F.when(n <= 0, F.lit(0.0))
        .when((varx <= FLAT * n * sxx) | (vary <= FLAT * n * syy), F.lit(None).cast("double"))
        .otherwise(cov / F.sqrt(varx * vary))
    )


def item_similarity(train: DataFrame, test: DataFrame) -> DataFrame:
    """``user_id, business_id, other_business_id, weight`` (possibly null) per warm pair and other business."""
    terms = _item_terms(train, test)
    w = _pearson(F.col("_n"), F.col("_sx"), F.col("_sy"), F.col("_sxx"), F.col("_syy"), F.col("_sxy"))
    return terms.select("user_id", "business_id", "other_business_id", w.alias("weight"))


def item_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """``user_id, business_id, base, n_others``: the business's mean over users other than u."""
    totals = train.groupBy("business_id").agg(F.sum("stars").alias("_s"), F.count(F.lit(1)).alias("_c"))
    own = train.select("user_id", "business_id", F.col("stars").alias("_rui"))
    joined = warm_pairs(train, test).join(totals, "business_id").join(own, ["user_id", "business_id"], "left")
    n_others = F.col("_c") - F.when(F.col("_rui").isNotNull(), 1).otherwise(0)
    s_others = F.col("_s") - F.coalesce(F.col("_rui"), F.lit(0.0))
    return joined.select(
        "user_id", "business_id",
        F.when(n_others > 0, s_others / n_others).otherwise(F.lit(0.0)).alias("base"),
        n_others.cast("bigint").alias("n_others"),
    )


def _weighted_items(train: DataFrame, test: DataFrame) -> DataFrame:
    terms = _item_terms(train, test)
    w = _pearson(F.col("_n"), F.col("_sx"), F.col("_sy"), F.col("_sxx"), F.col("_syy"), F.col("_sxy"))
    return terms.select("user_id", "business_id", "other_business_id", "stars", w.alias("weight"))


def _pairs_with_null_weight(weighted: DataFrame) -> DataFrame:
    return weighted.where(F.col("weight").isNull()).select("user_id", "business_id").distinct()


def item_neighbours(train: DataFrame, test: DataFrame, n: int = 5) -> DataFrame:
    """Top n other businesses of the user by signed weight, for warm pairs with no undefined weight."""
    weighted = _weighted_items(train, test).persist()
    usable = weighted.join(_pairs_with_null_weight(weighted), ["user_id", "business_id"], "left_anti")
    return _rank_items(usable, n)


def _rank_items(weighted: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("user_id", "business_id").orderBy(
        round9(F.col("weight")).desc(), F.col("other_business_id").asc())
    return (
        weighted.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("user_id", "business_id", F.col("other_business_id").alias("neighbour_id"), "weight", "stars", "rank")
    )


def predict_item_cf(train: DataFrame, test: DataFrame, n: int = 5, centered: bool = False) -> DataFrame:
    """Item-based predictions for every test pair.

    Unseen user or business: 3.0. If any weight of the pair is undefined,
    the baseline. Otherwise the baseline plus the weighted ratings of the n
    largest weights over the sum of their magnitudes (the baseline when that
    is 0). With ``centered=True`` neighbours contribute their rating minus
    the business's mean, and every prediction is clamped to [1, 5].
    """
    weighted = _weighted_items(train, test).persist()
    blocked = _pairs_with_null_weight(weighted).withColumn("_blocked", F.lit(True))
    usable = weighted.join(blocked, ["user_id", "business_id"], "left_anti")
    top = _rank_items(usable, n)
    if centered:
        means = business_means(train).select(F.col("business_id").alias("neighbour_id"),
                                             F.col("mean_stars").alias("_mj"))
        top = top.join(means, "neighbour_id").withColumn("stars", F.col("stars") - F.col("_mj"))
    sums = top.groupBy("user_id", "business_id").agg(
        F.sum(F.col("weight") * F.col("stars")).alias("_num"), F.sum(F.abs("weight")).alias("_den"))
    base = item_baseline(train, test)
    joined = (
        test.select("user_id", "business_id")
        .join(base, ["user_id", "business_id"], "left")
        .join(blocked, ["user_id", "business_id"], "left")
        .join(sums, ["user_id", "business_id"], "left")
    )
    warm_pred = (
        F.when(F.col("_blocked").isNotNull(), F.col("base"))
        .when(F.col("_den") > 0, F.col("base") + F.col("_num") / F.col("_den"))
        .otherwise(F.col("base"))
    )
    if centered:
        warm_pred = clamp(warm_pred)
    pred = F.when(F.col("base").isNull(), F.lit(COLD_DEFAULT)).otherwise(warm_pred)
    return joined.select("user_id", "business_id", pred.cast("double").alias("prediction"))
