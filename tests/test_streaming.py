import os

import pytest
from pyspark.sql import functions as F

from revmine.plans import streaming_jobs as J
from revmine.session import state_path
from revmine.sources.tables import read_businesses, read_interactions, read_reviews
from revmine.streaming.interactions import run_interaction_dedup
from revmine.streaming.reviews import run_review_stream
from tests.helpers import assert_same_rows

CASES = [
    (J.review_stream_upsert, J.REVIEW_STREAM_UPSERT_SQL),
    (J.review_stream_daily_counts, J.REVIEW_STREAM_DAILY_COUNTS_SQL),
    (J.review_stream_state_means, J.REVIEW_STREAM_STATE_MEANS_SQL),
    (J.interactions_stream_dedup, J.INTERACTIONS_STREAM_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_batch_sql(spark, sf001, job, sql, tmp_path):
    assert assert_same_rows(job(spark, sf001, root=str(tmp_path / "state")), sf001, sql) > 0


def _feed(df, folder, order_col, n_files):
    """Split a table into ``n_files`` files in ``order_col`` order, as a feed delivers it."""
    ranked = df.withColumn("_file", F.ntile(n_files).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, n_files + 1):
        ranked.where(F.col("_file") == i).drop("_file").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(1, n_files + 1)]


def test_review_feed_in_batches_with_restart(spark, odd, tmp_path):
    reviews = read_reviews(spark, odd)
    staged = _feed(reviews, str(tmp_path / "staged"), "ingested_at", 6)
    source = tmp_path / "feed"
    source.mkdir()
    root = str(tmp_path / "state")
    businesses = read_businesses(spark, odd)
    # Deliver the first half, stop, deliver the rest and resume from the checkpoint.
    for i, part in enumerate(staged):
        os.symlink(part, source / f"batch{i:03d}")
        if i == 2:
            run_review_stream(spark, str(source) + "/*", root, businesses, max_files_per_trigger=1)
    tables = run_review_stream(spark, str(source) + "/*", root, businesses, max_files_per_trigger=1)
    assert_same_rows(tables.read_current(spark), odd, J.REVIEW_STREAM_UPSERT_SQL)
    assert_same_rows(tables.read_daily(spark), odd, J.REVIEW_STREAM_DAILY_COUNTS_SQL)
    assert_same_rows(tables.read_states(spark), odd, J.REVIEW_STREAM_STATE_MEANS_SQL)
    # Replaying the last batch rewrites the same version: nothing changes.
    last = max(int(p[2:].split(".")[0]) for p in os.listdir(tmp_path / "state" / "daily") if p.startswith("v="))
    before = sorted(tables.read_daily(spark).collect())
    tables.merge(spark.read.parquet(staged[-1]), last)
    assert sorted(tables.read_daily(spark).collect()) == before


def test_interaction_feed_across_restart(spark, odd, tmp_path):
    inter = read_interactions(spark, odd).withColumn("_order", F.monotonically_increasing_id())
    staged = _feed(inter, str(tmp_path / "staged"), "_order", 4)
    source = tmp_path / "feed"
    source.mkdir()
    root = str(tmp_path / "state")
    for i, part in enumerate(staged):
        os.symlink(part, source / f"batch{i:03d}")
        if i == 1:
            run_interaction_dedup(spark, str(source) + "/*", root, max_files_per_trigger=1)
    out = run_interaction_dedup(spark, str(source) + "/*", root, max_files_per_trigger=1)
    assert_same_rows(out, odd, J.INTERACTIONS_STREAM_DEDUP_SQL)


def test_state_belongs_to_one_table(spark, tmp_path):
    """A replaced file and another folder each get a state of their own; an unchanged file keeps its state."""
    first, second = tmp_path / "a.parquet", tmp_path / "b.parquet"
    for path in (first, second):
        path.write_bytes(b"x")
    own = state_path(spark, "job", str(first))
    assert own == state_path(spark, "job", str(first)) != state_path(spark, "job", str(second))
    os.utime(first, (1, 1))
    assert own != state_path(spark, "job", str(first))
