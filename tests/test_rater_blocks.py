import pytest

from revmine.operators import rater_weights
from revmine.operators import recommend as C


def rmse(predict):
    return lambda train, test: C.prediction_error(predict(train, test), test)


USER_BASED = {
    "user_similarity": C.user_similarity,
    "user_neighbours": C.user_neighbours,
    "user_cf_all_raters": C.predict_user_cf_all,
    "user_cf_all_raters_rmse": rmse(C.predict_user_cf_all),
    "user_cf_rmse": rmse(C.predict_user_cf),
    "user_cf_predictions": C.predict_user_cf,
}


@pytest.fixture(scope="module")
def frames(spark):
    """Made-up ratings."""
    schema = "user_id string, business_id string, stars double"
    rows = [(f"u{u}", f"b{b}", 1.0 + (u * b + u + b * b) % 5) for u in range(30) for b in range(12) if (u * 7 + b * 5) % 3]
    return spark.createDataFrame(rows, schema).persist(), spark.createDataFrame([(f"u{u}", f"b{u % 13}", 3.0) for u in range(32)], schema).persist()


@pytest.mark.parametrize("name", USER_BASED)
def test_blocks_of_users_do_not_change_results(frames, monkeypatch, name):
    def rows():
        found = USER_BASED[name](*frames).collect()
        return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in found)

    whole = rows()
    monkeypatch.setattr(rater_weights, "CELL_ROWS", 100)
    assert whole and rows() == whole
