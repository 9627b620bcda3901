"""Streaming jobs: the review feed and the interaction export read as streams.

Each job processes everything available in the source table and returns the
table it maintains. State and checkpoints live below the job's folder under
the output root, so running a job again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmine.plans.review_jobs import CURRENT_REVIEWS_CTE
from revmine.session import state_path
from revmine.sources.tables import read_businesses, stream_source, table_path
from revmine.streaming.interactions import run_interaction_dedup
from revmine.streaming.reviews import run_review_stream


def review_stream_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current version of every review, merged from the feed batch by batch."""
    tables = run_review_stream(spark, stream_source(folder, "reviews"), root or state_path(spark, "review_stream_upsert", table_path(folder, "reviews")),
                               daily=False)
    return tables.read_current(spark)


def review_stream_daily_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per business and day: review count, star sum and mean, kept current from the feed."""
    tables = run_review_stream(spark, stream_source(folder, "reviews"),
                               root or state_path(spark, "review_stream_daily_counts", table_path(folder, "reviews")))
    return tables.read_daily(spark)


def review_stream_state_means(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Review-weighted mean stars per state, kept current from the feed."""
    tables = run_review_stream(spark, stream_source(folder, "reviews"),
                               root or state_path(spark, "review_stream_state_means", table_path(folder, "reviews")),
                               businesses=read_businesses(spark, folder), daily=False)
    return tables.read_states(spark)


def interactions_stream_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each distinct user-business pair of the export, emitted once."""
    return run_interaction_dedup(spark, stream_source(folder, "interactions"),
                                 root or state_path(spark, "interactions_stream_dedup", table_path(folder, "interactions")))


REVIEW_STREAM_UPSERT_SQL = f"""WITH {CURRENT_REVIEWS_CTE}
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, ingested_at FROM current_reviews
"""
REVIEW_STREAM_DAILY_COUNTS_SQL = f"""WITH {CURRENT_REVIEWS_CTE}
SELECT business_id, CAST(substr(date, 1, 10) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_reviews,
       sum(stars) AS star_sum, sum(stars) / count(*) AS mean_stars
FROM current_reviews GROUP BY business_id, CAST(substr(date, 1, 10) AS DATE)
"""
REVIEW_STREAM_STATE_MEANS_SQL = f"""WITH {CURRENT_REVIEWS_CTE}
SELECT b.state, CAST(count(*) AS BIGINT) AS n_reviews, sum(r.stars) AS star_sum, sum(r.stars) / count(*) AS stars
FROM current_reviews r JOIN businesses b ON r.business_id = b.business_id
WHERE b.state IS NOT NULL AND b.state <> ''
GROUP BY b.state
"""
INTERACTIONS_STREAM_DEDUP_SQL = """
SELECT DISTINCT user_id, business_id FROM interactions
WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')
"""
