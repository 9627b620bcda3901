"""Review statistics jobs: each reads a table folder and returns a DataFrame.

Each job has an equivalent SQL text beside it (``*_SQL``), written for DuckDB
over the same tables registered as views under their own names; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators import categories
from revmine.operators import reviews as R
from revmine.session import run_path
from revmine.sources import sinks
from revmine.sources.tables import read_businesses, read_json_lines, read_reviews

# Current reviews in SQL: the latest delivery of each review_id.
CURRENT_REVIEWS_CTE = """
current_reviews AS (
    SELECT * FROM reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)"""


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return R.current_reviews(read_reviews(spark, folder))


def category_ranking(spark: SparkSession, reviews_path: str, businesses_path: str) -> DataFrame:
    """Business categories ranked by mean review stars, from JSON-lines exports; a malformed line fails the job."""
    means = categories.category_means(read_json_lines(spark, reviews_path, "reviews"), read_json_lines(spark, businesses_path, "businesses"))
    return categories.rank_categories(means)


def count_useful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Current reviews with at least one useful vote."""
    return R.count_useful_reviews(_current(spark, folder))


COUNT_USEFUL_REVIEWS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT CAST(count_if(useful > 0) AS BIGINT) AS n FROM current_reviews
"""


def count_five_star_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Current reviews giving five stars."""
    return R.count_five_star_reviews(_current(spark, folder))


COUNT_FIVE_STAR_REVIEWS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT CAST(count_if(stars = 5.0) AS BIGINT) AS n FROM current_reviews
"""


def max_review_length(spark: SparkSession, folder: str) -> DataFrame:
    """Longest current review text, in Unicode code points."""
    return R.max_review_length(read_reviews(spark, folder))


MAX_REVIEW_LENGTH_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT CAST(coalesce(max(length(text)), 0) AS INTEGER) AS n_characters FROM current_reviews
"""


def review_counts_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Current reviews written by each user."""
    return R.review_counts(_current(spark, folder), "user_id")


REVIEW_COUNTS_BY_USER_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM current_reviews GROUP BY user_id
"""


def review_counts_by_business(spark: SparkSession, folder: str) -> DataFrame:
    """Current reviews received by each business, catalogued or not."""
    return R.review_counts(_current(spark, folder), "business_id")


REVIEW_COUNTS_BY_BUSINESS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT business_id, CAST(count(*) AS BIGINT) AS n FROM current_reviews GROUP BY business_id
"""


def count_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct reviewers (edits keep their user, so no dedup)."""
    return R.count_distinct(read_reviews(spark, folder), "user_id", "n_user")


COUNT_DISTINCT_USERS_SQL = """
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n_user FROM reviews
"""


def count_distinct_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct reviewed businesses."""
    return R.count_distinct(read_reviews(spark, folder), "business_id", "n_business")


COUNT_DISTINCT_BUSINESSES_SQL = """
SELECT CAST(count(DISTINCT business_id) AS BIGINT) AS n_business FROM reviews
"""


def top_reviewers(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k users with the most current reviews."""
    return R.top_reviewers(_current(spark, folder), k)


TOP_REVIEWERS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE},
counts AS (SELECT user_id, count(*) AS n FROM current_reviews GROUP BY user_id),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, user_id ASC) AS rank, user_id, n FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, user_id, CAST(n AS BIGINT) AS n FROM ranked WHERE rank <= 20
"""


def top_reviewed_businesses(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k businesses with the most current reviews."""
    return R.top_businesses(_current(spark, folder), k)


TOP_REVIEWED_BUSINESSES_SQL = f"""
WITH {CURRENT_REVIEWS_CTE},
counts AS (SELECT business_id, count(*) AS n FROM current_reviews GROUP BY business_id),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, business_id ASC) AS rank, business_id, n FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, business_id, CAST(n AS BIGINT) AS n FROM ranked WHERE rank <= 20
"""


def business_star_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Star sum, count and mean per reviewed business."""
    return R.business_star_totals(_current(spark, folder))


BUSINESS_STAR_TOTALS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT business_id, sum(stars) AS star_sum, CAST(count(*) AS BIGINT) AS n,
       sum(stars) / count(*) AS mean_stars
FROM current_reviews GROUP BY business_id
"""


def avg_stars_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Review-weighted mean stars per state, with the totals behind each mean."""
    return R.avg_stars_by_state(_current(spark, folder), read_businesses(spark, folder)).select(
        "state", "n_reviews", "star_sum", "stars"
    )


STATE_MEANS_CTE = f"""
{CURRENT_REVIEWS_CTE},
state_means AS (
    SELECT b.state, CAST(count(*) AS BIGINT) AS n_reviews, sum(r.stars) AS star_sum,
           sum(r.stars) / count(*) AS stars
    FROM current_reviews r JOIN businesses b ON r.business_id = b.business_id
    WHERE b.state IS NOT NULL AND b.state <> ''
    GROUP BY b.state
)"""

AVG_STARS_BY_STATE_SQL = f"""
WITH {STATE_MEANS_CTE}
SELECT state, n_reviews, star_sum, stars FROM state_means
"""


def top_states(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k states with the highest review-weighted mean stars."""
    return R.top_states(_current(spark, folder), read_businesses(spark, folder), k)


TOP_STATES_SQL = f"""
WITH {STATE_MEANS_CTE},
ranked AS (SELECT row_number() OVER (ORDER BY stars DESC, state ASC) AS rank, state, stars FROM state_means)
SELECT CAST(rank AS INTEGER) AS rank, state, stars FROM ranked WHERE rank <= 5
"""


def state_star_ranking(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rank all states by review-weighted mean stars and write ``state,stars`` as CSV.

    The CSV goes to ``output`` (default: the job's folder under the output
    root), rows in rank order. Returns ``state, stars, rank``.
    """
    ranked = R.rank_states(R.avg_stars_by_state(_current(spark, folder), read_businesses(spark, folder)))
    ranked = ranked.select("state", "stars", "rank").persist()
    sinks.write_csv(ranked, output or run_path(spark, "state_star_ranking"), ["rank"], ["state", "stars"])
    return ranked


STATE_STAR_RANKING_SQL = f"""
WITH {STATE_MEANS_CTE}
SELECT state, stars, CAST(row_number() OVER (ORDER BY stars DESC, state ASC) AS INTEGER) AS rank
FROM state_means
"""


def review_profile(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The one-record review profile, also written as one JSON object."""
    profile = R.review_profile(_current(spark, folder)).persist()
    sinks.write_json_object(profile, output or run_path(spark, "review_profile"))
    return profile


REVIEW_PROFILE_SQL = f"""
WITH {CURRENT_REVIEWS_CTE},
users AS (
    SELECT user_id AS id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, user_id) AS rk
    FROM current_reviews GROUP BY user_id
),
businesses_ AS (
    SELECT business_id AS id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, business_id) AS rk
    FROM current_reviews GROUP BY business_id
)
SELECT
    CAST(count_if(useful > 0) AS BIGINT) AS n_review_useful,
    CAST(count_if(stars = 5.0) AS BIGINT) AS n_review_5_star,
    CAST(coalesce(max(length(text)), 0) AS INTEGER) AS n_characters,
    CAST(count(DISTINCT user_id) AS BIGINT) AS n_user,
    (SELECT list({{'id': id, 'n': CAST(n AS BIGINT)}} ORDER BY rk) FROM users WHERE rk <= 20) AS top20_user,
    CAST(count(DISTINCT business_id) AS BIGINT) AS n_business,
    (SELECT list({{'id': id, 'n': CAST(n AS BIGINT)}} ORDER BY rk) FROM businesses_ WHERE rk <= 20) AS top20_business
FROM current_reviews
"""


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct reviewers (1% standard error)."""
    return R.approx_distinct(read_reviews(spark, folder), "user_id", "n_user_approx")


def approx_reviewers_per_business(spark: SparkSession, folder: str) -> DataFrame:
    """Per business, a HyperLogLog++ estimate of its distinct reviewers."""
    return R.approx_distinct_per_group(read_reviews(spark, folder), "business_id", "user_id", "n_users_approx")


def approx_top_businesses(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most reviewed businesses, each review_id counted once."""
    return R.top_reviewed_approx(read_reviews(spark, folder), k).select(
        "rank", "business_id", F.col("n_approx").cast("bigint")
    )
