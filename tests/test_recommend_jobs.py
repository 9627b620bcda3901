import os

import pytest

from revmine.plans import recommend_jobs as J
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (J.id_vocabulary, J.ID_VOCABULARY_SQL),
    (J.user_mean_ratings, J.USER_MEAN_RATINGS_SQL),
    (J.business_mean_ratings, J.BUSINESS_MEAN_RATINGS_SQL),
    (J.centered_ratings, J.CENTERED_RATINGS_SQL),
    (J.cold_start_split, J.COLD_START_SPLIT_SQL),
    (J.user_similarity, J.USER_SIMILARITY_SQL),
    (J.user_neighbours, J.USER_NEIGHBOURS_SQL),
    (J.user_cf_predictions, J.USER_CF_PREDICTIONS_SQL),
    (J.user_cf_all_raters, J.USER_CF_ALL_RATERS_SQL),
    (J.user_cf_rmse, J.USER_CF_RMSE_SQL),
    (J.item_similarity, J.ITEM_SIMILARITY_SQL),
    (J.item_baseline, J.ITEM_BASELINE_SQL),
    (J.item_neighbours, J.ITEM_NEIGHBOURS_SQL),
    (J.item_cf_predictions, J.ITEM_CF_PREDICTIONS_SQL),
    (J.item_cf_centered_predictions, J.ITEM_CF_CENTERED_PREDICTIONS_SQL),
    (J.item_cf_rmse, J.ITEM_CF_RMSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommend_job_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def _user_mean_rmse(folder, table):
    sql = J.BASE_CTE.join(["WITH ", ""]) + f"""
SELECT sqrt(avg((u.m - t.stars) ^ 2)) FROM ({table}) p JOIN test t USING (user_id, business_id)
JOIN umean u USING (user_id)"""
    return duckdb_rows(folder, sql)[0][0]


def test_als_is_near_user_means(spark, sf001, tmp_path):
    preds = J.als_predictions(spark, sf001, output=str(tmp_path / "als"))
    warm = duckdb_rows(sf001, J.BASE_CTE.join(["WITH ", ""]) + "\nSELECT user_id, business_id FROM warm")
    assert sorted((r.user_id, r.business_id) for r in preds.collect()) == sorted(warm)
    err = J.als_rmse(spark, sf001).collect()[0]
    assert err.n == len(warm)
    # factors of the plain stars, without a mean for each user, come within a tenth of the users' means
    assert err.rmse <= 1.1 * _user_mean_rmse(sf001, "SELECT user_id, business_id FROM warm")


def test_factors_cover_training_ids(spark, sf001):
    f = J.als_model_factors(spark, sf001)
    kinds = {r.kind for r in f.select("kind").distinct().collect()}
    assert kinds == {"user", "business"}
    assert all(len(r.features) == 5 for r in f.limit(10).collect())


def test_comparison(spark, sf001):
    rows = {r.method: r for r in J.recommender_comparison(spark, sf001).collect()}
    assert set(rows) == {"als", "user_cf", "item_cf"}
    user = duckdb_rows(sf001, J.USER_CF_RMSE_SQL)[0]
    item = duckdb_rows(sf001, J.ITEM_CF_RMSE_SQL)[0]
    assert rows["user_cf"].n == user[0] and abs(rows["user_cf"].rmse - user[2]) < 1e-9
    assert rows["item_cf"].n == item[0] and abs(rows["item_cf"].rmse - item[2]) < 1e-9
