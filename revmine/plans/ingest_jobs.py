"""Ingestion jobs: validate the raw exports and write clean tables.

Each run writes its tables and quarantine folders to a new run folder below
the given target (or the job's folder under the output root), so a rerun
never changes or removes the tables of an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmine.plans.review_jobs import CURRENT_REVIEWS_CTE
from revmine.session import run_path, state_path
from revmine.sources import ingest
from revmine.streaming.reviews import ReviewStreamTables
from revmine.sources.tables import read_businesses, read_interactions, read_raw_ratings, read_reviews, table_path


def reviews_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Validate every review row; write accepted rows (with ``event_time``) and quarantine the rest."""
    base = run_path(spark, "reviews_ingest", target)
    return ingest.ingest_reviews(read_reviews(spark, folder), f"{base}/reviews", f"{base}/quarantine")


REVIEWS_INGEST_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
       CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time, ingested_at
FROM reviews
WHERE review_id IS NOT NULL AND length(trim(review_id)) > 0
  AND user_id IS NOT NULL AND length(trim(user_id)) > 0
  AND business_id IS NOT NULL AND length(trim(business_id)) > 0
  AND stars IN (1.0, 2.0, 3.0, 4.0, 5.0)
  AND useful >= 0 AND funny >= 0 AND cool >= 0
  AND regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def reviews_current_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the review deliveries into the persistent current-reviews table; return it.

    The table keeps one row per review_id, the delivery with the latest
    ``ingested_at``; running the job again merges the same deliveries again
    and leaves the table as it was.
    """
    tables = ReviewStreamTables(target or state_path(spark, "reviews_current_upsert", table_path(folder, "reviews")), daily=False)
    tables.merge_next(read_reviews(spark, folder))
    return tables.read_current(spark)


REVIEWS_CURRENT_UPSERT_SQL = f"""WITH {CURRENT_REVIEWS_CTE}
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, ingested_at FROM current_reviews
"""


def businesses_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the business catalogue keyed by business; quarantine missing or repeated keys."""
    base = run_path(spark, "businesses_ingest", target)
    return ingest.ingest_businesses(read_businesses(spark, folder), f"{base}/businesses", f"{base}/quarantine")


BUSINESSES_INGEST_SQL = """
SELECT * FROM businesses
WHERE business_id IS NOT NULL AND length(trim(business_id)) > 0
  AND business_id IN (SELECT business_id FROM businesses GROUP BY business_id HAVING count(*) = 1)
"""


def interactions_clean(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one row per distinct interaction, stray header lines dropped."""
    base = run_path(spark, "interactions_clean", target)
    return ingest.write_interactions(read_interactions(spark, folder), f"{base}/interactions")


INTERACTIONS_CLEAN_SQL = """
SELECT DISTINCT user_id, business_id FROM interactions
WHERE NOT (user_id = 'user_id' AND business_id = 'business_id')
"""


def ratings_clean(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed training and held-out ratings; bad stars quarantined with their raw text."""
    base = run_path(spark, "ratings_clean", target)
    return ingest.ingest_ratings(
        read_raw_ratings(spark, folder, "train"),
        read_raw_ratings(spark, folder, "test"),
        f"{base}/ratings",
        f"{base}/quarantine",
    )


# Ratings cleaned in SQL: header rows dropped, stars trimmed and parsed, one per pair.
CLEAN_RATINGS_CTE = """
raw_ratings AS (
    SELECT 'train' AS split, user_id, business_id, stars FROM train_ratings
    UNION ALL
    SELECT 'test' AS split, user_id, business_id, stars FROM test_ratings
),
parsed_ratings AS (
    SELECT split, user_id, business_id,
           CASE WHEN regexp_matches(trim(stars), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
                THEN TRY_CAST(trim(stars) AS DOUBLE) END AS value
    FROM raw_ratings
    WHERE user_id IS DISTINCT FROM 'user_id'
),
clean_ratings AS (
    SELECT split, user_id, business_id, max(value) AS stars
    FROM parsed_ratings
    WHERE value BETWEEN 1.0 AND 5.0 AND user_id IS NOT NULL AND business_id IS NOT NULL
    GROUP BY split, user_id, business_id
),
train AS (SELECT user_id, business_id, stars FROM clean_ratings WHERE split = 'train'),
test AS (SELECT user_id, business_id, stars FROM clean_ratings WHERE split = 'test')"""

RATINGS_CLEAN_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT split, user_id, business_id, stars FROM clean_ratings
"""
