"""Validated ingestion of the raw exports.

Each loader tags every row with the first rule it breaks (``reject_reason``),
writes accepted rows as a table and rejected rows, with their reason, to a
quarantine folder. Targets must be new folders; nothing is overwritten.

The cleaning steps (:func:`clean_interactions`, :func:`clean_ratings`) are
also the first step of the mining jobs, which read the raw exports directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revmine.functions.columns import is_header_row

REASON = "reject_reason"

# A plain decimal number: optional sign, digits with an optional point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# The review date layout, YYYY-MM-DD HH:MM:SS.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is not true, else null."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def _nonblank(col: str) -> Column:
    return F.col(col).isNotNull() & (F.length(F.trim(F.col(col))) > 0)


def utc_event_time(date_col: str = "date") -> Column:
    """``YYYY-MM-DD HH:MM:SS`` read as a UTC instant; null when not a valid calendar time."""
    return F.when(
        F.col(date_col).rlike(DATE_PATTERN),
        F.try_to_timestamp(F.concat(F.col(date_col), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss xx")),
    )


def tag_reviews(reviews: DataFrame) -> DataFrame:
    """Adds ``event_time`` and ``reject_reason`` (null for an accepted row)."""
    with_time = reviews.withColumn("event_time", utc_event_time("date"))
    rules = [
        ("missing_review_id", _nonblank("review_id")),
        ("missing_user_id", _nonblank("user_id")),
        ("missing_business_id", _nonblank("business_id")),
        ("bad_stars", F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0)),
        ("bad_useful", F.col("useful") >= 0),
        ("bad_funny", F.col("funny") >= 0),
        ("bad_cool", F.col("cool") >= 0),
        ("bad_date", F.col("event_time").isNotNull()),
    ]
    return with_time.withColumn(REASON, _first_failure(rules))


REVIEW_TABLE_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
    "text", "date", "event_time", "ingested_at",
]


def ingest_reviews(reviews: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Validate the review feed, quarantine failures, write accepted rows.

    Accepted rows keep every column unchanged (repeats and edits included) and
    gain ``event_time``. Returns the written table as read back.
    """
    tagged = tag_reviews(reviews).persist()
    tagged.where(F.col(REASON).isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    tagged.where(F.col(REASON).isNull()).select(*REVIEW_TABLE_COLUMNS).write.mode("errorifexists").parquet(table_path)
    tagged.unpersist()
    return reviews.sparkSession.read.parquet(table_path)


def tag_businesses(businesses: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: a missing key, or a key that occurs more than once."""
    per_key = Window.partitionBy("business_id")
    counted = businesses.withColumn("_copies", F.count(F.lit(1)).over(per_key))
    rules = [
        ("missing_business_id", F.length("business_id") > 0),
        ("repeated_business_id", F.col("_copies") == 1),
    ]
    return counted.withColumn(REASON, _first_failure(rules)).drop("_copies")


def ingest_businesses(businesses: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the catalogue keyed by business, every column as stored."""
    tagged = tag_businesses(businesses).persist()
    tagged.where(F.col(REASON).isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    tagged.where(F.col(REASON).isNull()).drop(REASON).write.mode("errorifexists").parquet(table_path)
    tagged.unpersist()
    return businesses.sparkSession.read.parquet(table_path)


def clean_interactions(interactions: DataFrame) -> DataFrame:
    """Distinct ``(user_id, business_id)`` pairs, without stray header lines."""
    return (
        interactions.select("user_id", "business_id")
        .where(~is_header_row("user_id", "business_id"))
        .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .distinct()
    )


def write_interactions(interactions: DataFrame, table_path: str) -> DataFrame:
    clean_interactions(interactions).write.mode("errorifexists").parquet(table_path)
    return interactions.sparkSession.read.parquet(table_path)


def tag_ratings(raw: DataFrame, split: str) -> DataFrame:
    """Parse raw star text; adds ``split``, ``value`` and ``reject_reason``.

    Header lines (``user_id = 'user_id'``) are dropped first. Stars are
    trimmed and must be a plain decimal number within [1, 5].
    """
    text = F.regexp_replace("stars", r"^\s+|\s+$", "")
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    rows = (
        raw.where(F.coalesce(F.col("user_id") != F.lit("user_id"), F.lit(True)))
        .withColumn("split", F.lit(split))
        .withColumn("value", value)
    )
    rules = [
        ("missing_stars", F.col("stars").isNotNull() & (F.length(text) > 0)),
        ("unreadable_stars", F.col("value").isNotNull()),
        ("stars_out_of_range", F.col("value").between(1.0, 5.0)),
        ("missing_key", F.col("user_id").isNotNull() & F.col("business_id").isNotNull()),
    ]
    return rows.withColumn(REASON, _first_failure(rules))


def accepted_ratings(tagged: DataFrame) -> DataFrame:
    """One rating per split and pair: the highest accepted value."""
    return (
        tagged.where(F.col(REASON).isNull())
        .groupBy("split", "user_id", "business_id")
        .agg(F.max("value").alias("stars"))
    )


def clean_ratings(raw: DataFrame, split: str = "train") -> DataFrame:
    """Typed ratings ``user_id, business_id, stars`` of one split."""
    return accepted_ratings(tag_ratings(raw, split)).drop("split")


def ingest_ratings(train_raw: DataFrame, test_raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Clean both rating exports into one table keyed by ``(split, user_id, business_id)``."""
    tagged = tag_ratings(train_raw, "train").unionByName(tag_ratings(test_raw, "test")).persist()
    (
        tagged.where(F.col(REASON).isNotNull())
        .select("split", "user_id", "business_id", F.col("stars").alias("raw_stars"), REASON)
        .write.mode("errorifexists").parquet(quarantine_path)
    )
    accepted_ratings(tagged).write.mode("errorifexists").partitionBy("split").parquet(table_path)
    tagged.unpersist()
    return train_raw.sparkSession.read.parquet(table_path).select("split", "user_id", "business_id", "stars")
