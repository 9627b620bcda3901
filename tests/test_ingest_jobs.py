import os

import pytest
from pyspark.sql import functions as F

from revmine.plans import ingest_jobs as J
from revmine.sources import ingest
from tests.helpers import assert_same_rows

CASES = [
    (J.reviews_ingest, J.REVIEWS_INGEST_SQL),
    (J.businesses_ingest, J.BUSINESSES_INGEST_SQL),
    (J.interactions_clean, J.INTERACTIONS_CLEAN_SQL),
    (J.ratings_clean, J.RATINGS_CLEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_job_matches_sql(spark, job, sql, scale, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same_rows(job(spark, folder, target=str(tmp_path / "t")), folder, sql) > 0


def test_reviews_ingest_rerun_is_idempotent(spark, sf001, tmp_path):
    first = J.reviews_ingest(spark, sf001, target=str(tmp_path / "t")).count()
    second = J.reviews_ingest(spark, sf001, target=str(tmp_path / "t")).count()
    assert first == second


def test_review_rules_and_event_time(spark):
    # Made-up rows for the test: one valid, one per broken rule.
    rows = [
        ("r1", "u", "b", 4.0, 0, 0, 0, " t ", "2024-02-29 23:59:59"),
        ("r2", " ", "b", 4.0, 0, 0, 0, None, "2024-01-01 00:00:00"),
        ("r3", "u", "b", 4.5, 0, 0, 0, None, "2024-01-01 00:00:00"),
        ("r4", "u", "b", 4.0, -1, 0, 0, None, "2024-01-01 00:00:00"),
        ("r5", "u", "b", 4.0, 0, 0, 0, None, "2025-02-29 10:00:00"),
        ("r6", "u", "b", 4.0, 0, 0, 0, None, "2024-01-01T00:00:00"),
    ]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, "
                               "useful bigint, funny bigint, cool bigint, text string, date string")
    got = {r.review_id: (r.reject_reason, r.event_time) for r in ingest.tag_reviews(df).collect()}
    assert got["r1"][0] is None and got["r1"][1].isoformat() == "2024-02-29T23:59:59"
    assert got["r2"][0] == "missing_user_id"
    assert got["r3"][0] == "bad_stars"
    assert got["r4"][0] == "bad_useful"
    assert got["r5"][0] == "bad_date"
    assert got["r6"][0] == "bad_date"


def test_rating_parsing(spark):
    rows = [("u", "b", " 4 "), ("u", "b", "4.00"), ("u", "c", "n/a"), ("u", "d", "0.0"), ("u", "e", ""),
            ("u", "f", None), ("user_id", "business_id", "stars"), ("u", "g", "NaN"), ("u", "h", "5")]
    df = spark.createDataFrame(rows, "user_id string, business_id string, stars string")
    tagged = {(r.business_id, r.stars): r.reject_reason for r in ingest.tag_ratings(df, "train").collect()}
    assert tagged[("b", " 4 ")] is None and tagged[("b", "4.00")] is None
    assert tagged[("c", "n/a")] == "unreadable_stars"
    assert tagged[("d", "0.0")] == "stars_out_of_range"
    assert tagged[("e", "")] == "missing_stars"
    assert tagged[("f", None)] == "missing_stars"
    assert tagged[("g", "NaN")] == "unreadable_stars"
    assert ("business_id", "stars") not in tagged
    clean = {(r.business_id, r.stars) for r in ingest.clean_ratings(df).collect()}
    assert clean == {("b", 4.0), ("h", 5.0)}


def test_businesses_with_repeated_keys_are_quarantined(spark, tmp_path):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("", "z"), ("b", None)], "business_id string, state string")
    tagged = ingest.tag_businesses(df)
    assert {r.business_id for r in tagged.where(F.col("reject_reason").isNull()).collect()} == {"b"}


def test_upsert_independent_of_batch_order_and_repeats(spark, odd, tmp_path):
    from revmine.streaming.reviews import ReviewStreamTables
    from revmine.sources.tables import read_reviews

    reviews = read_reviews(spark, odd)
    parts = reviews.randomSplit([1.0, 1.0, 1.0], seed=7)
    tables = ReviewStreamTables(str(tmp_path / "upsert"))
    for part in [parts[2], parts[0], parts[2], parts[1]]:
        tables.merge_next(part)
    assert_same_rows(tables.read_current(spark), odd, J.REVIEWS_CURRENT_UPSERT_SQL)


def test_upsert_job_rerun(spark, sf001, tmp_path):
    first = J.reviews_current_upsert(spark, sf001, target=str(tmp_path / "u")).count()
    again = J.reviews_current_upsert(spark, sf001, target=str(tmp_path / "u"))
    assert again.count() == first
    assert_same_rows(again, sf001, J.REVIEWS_CURRENT_UPSERT_SQL)
