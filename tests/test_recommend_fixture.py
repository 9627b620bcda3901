import pytest

from revmine.operators import recommend as C

RATINGS = {
    "u1": {"a": 5, "b": 3, "c": 4},
    "u2": {"a": 4, "b": 2, "c": 5, "d": 5},
    "u3": {"a": 1, "b": 5, "c": 2, "d": 1},
    "u4": {"a": 3, "b": 4, "d": 2, "e": 4},
}
PAIRS = [("u1", "d"), ("u4", "c"), ("u1", "e"), ("u1", "a"), ("u4", "e"), ("u9", "a"), ("u1", "z"), ("u9", "z")]
EXPECTED = {
    # pair: (user-based 30 neighbours, user-based all raters, item-based)
    ("u1", "d"): (5.0, 5.185727, 4.560593),
    ("u4", "c"): (2.842524, 2.842524, 3.848404),
    ("u1", "e"): (3.25, 3.25, 4.0),
    ("u1", "a"): (5.0, 4.690756, 3.296296),
    ("u4", "e"): (4.0, 4.0, 0.0),
    ("u9", "a"): (3.25, 3.0, 3.0),
    ("u1", "z"): (4.0, 3.0, 3.0),
    ("u9", "z"): (3.0, 3.0, 3.0),
}


@pytest.fixture(scope="module")
def frames(spark):
    train = spark.createDataFrame(
        [(u, b, float(s)) for u, row in RATINGS.items() for b, s in row.items()],
        "user_id string, business_id string, stars double")
    test = spark.createDataFrame([(u, b, 3.0) for u, b in PAIRS], "user_id string, business_id string, stars double")
    return train, test


def preds(df):
    return {(r.user_id, r.business_id): round(r.prediction, 6) for r in df.collect()}


def test_user_cf(frames):
    got = preds(C.predict_user_cf(*frames))
    assert got == {k: v[0] for k, v in EXPECTED.items()}


def test_user_cf_all_raters(frames):
    got = preds(C.predict_user_cf_all(*frames))
    assert got == {k: v[1] for k, v in EXPECTED.items()}


def test_item_cf(frames):
    got = preds(C.predict_item_cf(*frames))
    assert got == {k: v[2] for k, v in EXPECTED.items()}


def test_user_weights_of_u1(frames):
    sims = {(r.user_id, r.other_user_id): round(r.weight, 6) for r in C.user_similarity(*frames).collect()}
    assert sims[("u1", "u2")] == 0.632456
    assert sims[("u1", "u3")] == -0.933139
    assert sims[("u1", "u4")] == -0.894427


def test_item_weights_for_u1_d(frames):
    w = {r.other_business_id: r.weight for r in C.item_similarity(*frames).collect()
         if (r.user_id, r.business_id) == ("u1", "d")}
    assert {k: round(v, 6) for k, v in w.items()} == {"a": 0.891042, "b": -0.995871, "c": 1.0}


def test_signed_ranking_picks_positive_weight(frames):
    top = C.user_neighbours(*frames, n=1).collect()
    pick = {(r.user_id, r.business_id): r.neighbour_id for r in top}
    assert pick[("u1", "d")] == "u2"


def test_item_weight_without_co_rater_is_zero(frames):
    w = {(r.user_id, r.business_id, r.other_business_id): r.weight for r in C.item_similarity(*frames).collect()}
    assert w[("u4", "c", "e")] == 0.0
    assert w[("u1", "e", "a")] is None


def test_constant_fractional_ratings_have_no_similarity(spark):
    """Made-up ratings: one user always gives 1.4, and one business gets 4.1 from everyone."""
    rows = [("flat", f"b{i}", 1.4) for i in range(3)] + [(f"u{k}", f"b{i}", float(1 + (i + k) % 4)) for k in range(7) for i in range(3)]
    rows += [(f"u{k}", "same", 4.1) for k in range(7)]
    train = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    flat = C.center_ratings(train).where("user_id = 'flat'").collect()
    assert [r.deviation for r in flat] == [0.0] * 3
    test = spark.createDataFrame([("flat", "same", 4.0)], "user_id string, business_id string, stars double")
    assert {r.weight for r in C.item_similarity(train, test).collect()} <= {None, 0.0}
    assert {r.weight for r in C.user_similarity(train, test).collect()} == {0.0}
