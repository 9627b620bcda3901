"""Statistics, rankings and sketches over the review feed.

The feed repeats deliveries and carries edits, so most statistics first reduce
it to *current* reviews: per ``review_id`` the delivery with the latest
``ingested_at``. Rows equal in both keys are identical, so ties do not matter.

Scale notes. Counting and summing aggregate partially before the shuffle, so a
business holding a large share of the rows costs one partial row per input
partition. Top-k lists use ``row_number() <= k``, which Spark plans as a
per-partition group limit before a single small exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: its latest delivery."""
    latest_first = Window.partitionBy("review_id").orderBy(F.col("ingested_at").desc())
    return (
        reviews.withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def count_useful_reviews(reviews: DataFrame) -> DataFrame:
    """One row ``n``: reviews with at least one useful vote."""
    return reviews.agg(F.count_if(F.col("useful") > 0).alias("n"))


def count_five_star_reviews(reviews: DataFrame) -> DataFrame:
    """One row ``n``: reviews giving five stars."""
    return reviews.agg(F.count_if(F.col("stars") == 5.0).alias("n"))


def max_review_length(reviews: DataFrame) -> DataFrame:
    """One row ``n_characters``: longest text of a current review in code points, 0 without text.

    Only the lengths go through the shuffle that finds current reviews.
    """
    return current_reviews(reviews.select("review_id", "ingested_at", F.length("text").alias("_length"))).agg(
        F.coalesce(F.max("_length"), F.lit(0)).cast("int").alias("n_characters")
    )


def review_counts(reviews: DataFrame, by: str) -> DataFrame:
    """Reviews per ``by`` (``user_id`` or ``business_id``), as ``(by, n)``."""
    return reviews.groupBy(by).agg(F.count(F.lit(1)).alias("n"))


def count_distinct(reviews: DataFrame, by: str, alias: str) -> DataFrame:
    """One row: the exact number of distinct values of ``by``."""
    return reviews.agg(F.count_distinct(by).alias(alias))


def top_k(counts: DataFrame, id_col: str, k: int, count_col: str = "n") -> DataFrame:
    """The k rows with the largest count, ties by id; with ``rank`` from 1."""
    order = Window.orderBy(F.col(count_col).desc(), F.col(id_col).asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), id_col, count_col)
    )


def top_reviewers(reviews: DataFrame, k: int = 20) -> DataFrame:
    return top_k(review_counts(reviews, "user_id"), "user_id", k)


def top_businesses(reviews: DataFrame, k: int = 20) -> DataFrame:
    return top_k(review_counts(reviews, "business_id"), "business_id", k)


def review_profile(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The one-row profile of a review table.

    Columns ``n_review_useful, n_review_5_star, n_characters, n_user,
    top20_user, n_business, top20_business``. One grouping-sets aggregation
    reads the reviews once and yields per-user counts, per-business counts
    and the overall statistics together; that result (one row per user and
    per business) is checkpointed, and the counts and top-k lists are taken
    from it. The parts are folded into one row by a union and a global
    aggregate, without a join.
    """
    from revmine.session import checkpoint_root

    checkpoint_root(reviews.sparkSession)
    per_key = (
        reviews.groupingSets([["user_id"], ["business_id"], []], "user_id", "business_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("useful") > 0).alias("_useful"),
            F.count_if(F.col("stars") == 5.0).alias("_five"),
            F.max(F.length("text")).alias("_longest"),
            F.grouping_id().alias("_set"),
        )
        .checkpoint()
    )
    # grouping_id sets a bit for each column aggregated away: 1 per user, 2 per business, 3 overall.
    users = per_key.where(F.col("_set") == 1).select("user_id", "n")
    businesses = per_key.where(F.col("_set") == 2).select("business_id", "n")
    overall = per_key.where(F.col("_set") == 3).select(
        F.col("_useful").alias("n_review_useful"),
        F.col("_five").alias("n_review_5_star"),
        F.coalesce(F.col("_longest"), F.lit(0)).cast("int").alias("n_characters"),
    )
    entry = "struct<rank:int,id:string,n:bigint>"
    parts = (
        overall.select(
            "*",
            F.lit(None).cast("bigint").alias("n_user"),
            F.lit(None).cast("bigint").alias("n_business"),
            F.lit(None).cast(entry).alias("_user"),
            F.lit(None).cast(entry).alias("_business"),
        )
        .unionByName(users.agg(F.count(F.lit(1)).alias("n_user")), allowMissingColumns=True)
        .unionByName(businesses.agg(F.count(F.lit(1)).alias("n_business")), allowMissingColumns=True)
        .unionByName(
            top_k(users, "user_id", k).select(F.struct("rank", F.col("user_id").alias("id"), "n").alias("_user")),
            allowMissingColumns=True,
        )
        .unionByName(
            top_k(businesses, "business_id", k).select(
                F.struct("rank", F.col("business_id").alias("id"), "n").alias("_business")),
            allowMissingColumns=True,
        )
    )

    def ordered(col: str) -> Column:
        entries = F.sort_array(F.collect_list(col))
        return F.transform(entries, lambda e: F.struct(e["id"].alias("id"), e["n"].alias("n")))

    return parts.agg(
        F.coalesce(F.max("n_review_useful"), F.lit(0)).cast("bigint").alias("n_review_useful"),
        F.coalesce(F.max("n_review_5_star"), F.lit(0)).cast("bigint").alias("n_review_5_star"),
        F.coalesce(F.max("n_characters"), F.lit(0)).cast("int").alias("n_characters"),
        F.coalesce(F.max("n_user"), F.lit(0)).cast("bigint").alias("n_user"),
        ordered("_user").alias("top20_user"),
        F.coalesce(F.max("n_business"), F.lit(0)).cast("bigint").alias("n_business"),
        ordered("_business").alias("top20_business"),
    )


def business_star_totals(reviews: DataFrame) -> DataFrame:
    """Per business: ``star_sum``, ``n`` and ``mean_stars``."""
    return (
        reviews.groupBy("business_id")
        .agg(F.sum("stars").alias("star_sum"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean_stars", F.col("star_sum") / F.col("n"))
    )


def avg_stars_by_state(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review-weighted mean stars per state: ``state, n_reviews, star_sum, stars``.

    Reviews are summed per business before the join, so the join sees one row
    per reviewed business instead of one per review. Reviews of businesses
    missing from the catalogue, and states that are null or empty, drop out.
    States compare exactly as stored.
    """
    totals = reviews.groupBy("business_id").agg(
        F.sum("stars").alias("star_sum"), F.count(F.lit(1)).alias("n")
    )
    located = businesses.select("business_id", "state").where(
        F.col("state").isNotNull() & (F.col("state") != "")
    )
    return (
        totals.join(located, "business_id")
        .groupBy("state")
        .agg(F.sum("n").alias("n_reviews"), F.sum("star_sum").alias("star_sum"))
        .withColumn("stars", F.col("star_sum") / F.col("n_reviews"))
    )


def rank_states(state_means: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 for the highest mean, ties by state, no gaps.

    The input has one row per state, a small table, so one ordered window is
    cheap.
    """
    order = Window.orderBy(F.col("stars").desc(), F.col("state").asc())
    return state_means.withColumn("rank", F.row_number().over(order).cast("int"))


def top_states(reviews: DataFrame, businesses: DataFrame, k: int = 5) -> DataFrame:
    ranked = rank_states(avg_stars_by_state(reviews, businesses))
    return ranked.where(F.col("rank") <= k).select("rank", "state", "stars")


def approx_distinct(reviews: DataFrame, col: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``col``.

    The sketch is a fixed-size mergeable aggregate, so it is computed
    partially on every partition; ``rsd=0.01`` keeps the error well under 5%.
    """
    return reviews.agg(F.approx_count_distinct(col, rsd).alias(alias))


def approx_distinct_per_group(reviews: DataFrame, by: str, col: str, alias: str, rsd: float = 0.02) -> DataFrame:
    """Per ``by``, a HyperLogLog++ estimate of the distinct values of ``col``.

    At ``rsd=0.02`` each group's sketch is about 3 KB. Small groups are
    counted nearly exactly by the sketch's linear-counting range.
    """
    return reviews.groupBy(by).agg(F.approx_count_distinct(col, rsd).alias(alias))


def top_reviewed_approx(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k most reviewed businesses, counting each ``review_id`` once.

    Counts are taken in one aggregation pass with partial aggregation, whose
    memory per task is bounded (hash aggregation spills), so they come out
    exact, which is within any stated error.
    """
    counts = reviews.groupBy("business_id").agg(F.count_distinct("review_id").alias("n_approx"))
    return top_k(counts, "business_id", k, count_col="n_approx")
