"""Mean review stars per business category.

A review counts for every category of its business. Stars are summed per business
first, so a business with many reviews and categories is one row when its total is
shared out, and the texts and votes of the reviews are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.operators.reviews import current_reviews
from revmine.operators.similarity import ordered_index


def category_names(categories: Column) -> Column:
    """The distinct names of a comma-separated list, without white space around them; none for null."""
    names = F.transform(F.split(categories, ","), lambda name: F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.array_distinct(F.array_remove(names, ""))


def category_means(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``category, n_reviews, stars``: the mean over all current reviews of the category's businesses."""
    latest = current_reviews(reviews.select("review_id", "ingested_at", "business_id", "stars"))
    totals = latest.groupBy("business_id").agg(F.sum("stars").alias("_stars"), F.count(F.lit(1)).alias("_n"))
    named = businesses.select("business_id", F.explode(category_names(F.col("categories"))).alias("category"))
    return named.join(totals, "business_id").groupBy("category").agg(
        F.sum("_n").alias("n_reviews"), (F.sum("_stars") / F.sum("_n")).alias("stars"))


def rank_categories(means: DataFrame) -> DataFrame:
    """Adds ``rank`` from 1: the highest mean first, ties by name; no gaps and no shared ranks."""
    ranked = ordered_index(means, [F.desc("stars"), "category"], "rank")
    return ranked.select((F.col("rank") + 1).cast("int").alias("rank"), "category", "n_reviews", "stars")
