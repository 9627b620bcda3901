import glob
import json
import os

import pytest

from revmine.plans import review_jobs as J
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (J.count_useful_reviews, J.COUNT_USEFUL_REVIEWS_SQL),
    (J.count_five_star_reviews, J.COUNT_FIVE_STAR_REVIEWS_SQL),
    (J.max_review_length, J.MAX_REVIEW_LENGTH_SQL),
    (J.review_counts_by_user, J.REVIEW_COUNTS_BY_USER_SQL),
    (J.review_counts_by_business, J.REVIEW_COUNTS_BY_BUSINESS_SQL),
    (J.count_distinct_users, J.COUNT_DISTINCT_USERS_SQL),
    (J.count_distinct_businesses, J.COUNT_DISTINCT_BUSINESSES_SQL),
    (J.top_reviewers, J.TOP_REVIEWERS_SQL),
    (J.top_reviewed_businesses, J.TOP_REVIEWED_BUSINESSES_SQL),
    (J.business_star_totals, J.BUSINESS_STAR_TOTALS_SQL),
    (J.avg_stars_by_state, J.AVG_STARS_BY_STATE_SQL),
    (J.top_states, J.TOP_STATES_SQL),
    (J.state_star_ranking, J.STATE_STAR_RANKING_SQL),
    (J.review_profile, J.REVIEW_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_review_job_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    n = assert_same_rows(job(spark, folder), folder, sql)
    assert n > 0


def test_state_ranking_csv_in_rank_order(spark, sf001, tmp_path):
    out = str(tmp_path / "ranking")
    ranked = J.state_star_ranking(spark, sf001, output=out)
    files = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "state,stars"
    expected = [r.state for r in ranked.orderBy("rank").collect()]
    assert [line.rsplit(",", 1)[0].strip('"') for line in lines[1:]] == expected


def test_profile_json_has_seven_keys(spark, sf001, tmp_path):
    out = str(tmp_path / "profile")
    J.review_profile(spark, sf001, output=out)
    files = glob.glob(os.path.join(out, "part-*.json"))
    record = json.loads(open(files[0], encoding="utf-8").read())
    assert list(record) == [
        "n_review_useful", "n_review_5_star", "n_characters", "n_user",
        "top20_user", "n_business", "top20_business",
    ]
    assert len(record["top20_user"]) == 20


def test_approx_distinct_users_within_five_percent(spark, sf001):
    exact = duckdb_rows(sf001, "SELECT count(DISTINCT user_id) FROM reviews")[0][0]
    est = J.approx_distinct_users(spark, sf001).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_reviewers_per_business_bounds(spark, sf001):
    exact = dict(duckdb_rows(sf001, "SELECT business_id, count(DISTINCT user_id) FROM reviews GROUP BY 1"))
    est = {r.business_id: r.n_users_approx for r in J.approx_reviewers_per_business(spark, sf001).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[b] - exact[b]) <= 0.10 * exact[b] for b in exact)
    assert close >= 0.95 * len(exact)
    for b, n in exact.items():
        assert abs(est[b] - n) <= (2 if n < 10 else 0.25 * n)


def test_approx_top_businesses_bounds(spark, sf001):
    counts = dict(duckdb_rows(sf001, "SELECT business_id, count(DISTINCT review_id) FROM reviews GROUP BY 1"))
    total = duckdb_rows(sf001, "SELECT count(DISTINCT review_id) FROM reviews")[0][0]
    rows = J.approx_top_businesses(spark, sf001).orderBy("rank").collect()
    ck = sorted(counts.values(), reverse=True)[19]
    got = {r.business_id for r in rows}
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert counts[r.business_id] >= ck - 0.001 * total
        assert abs(r.n_approx - counts[r.business_id]) <= 0.001 * total
    for b, c in counts.items():
        if c > ck + 0.001 * total:
            assert b in got
