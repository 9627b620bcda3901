"""The best unrated businesses against all pairs scored by hand, and the choice of a regularisation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revmine.operators import recommend, recommendations
from revmine.operators.model_selection import fold_of, load_model, select_regularisation
from revmine.operators.recommendations import top_unrated
from revmine.plans import recommend_jobs
from revmine.sources.ingest import clean_ratings
from revmine.sources.tables import read_raw_ratings


@pytest.mark.parametrize("k", [1, 4, 50])
def test_top_unrated_matches_scoring_all_pairs(spark, monkeypatch, k):
    """Made-up factors in small blocks, with ties; user 0 rated everything, user 1 nothing."""
    monkeypatch.setattr(recommendations, "USERS", 7)
    monkeypatch.setattr(recommendations, "BUSINESSES", 5)
    chance = np.random.default_rng(1)
    users, items = chance.integers(-2, 3, (30, 3)), chance.integers(-2, 3, (23, 3))
    rated = {(0, i) for i in range(23)} | {(int(u), int(i)) for u, i in chance.integers(0, 23, (150, 2)) if u != 1}
    frame = lambda rows: spark.createDataFrame([(n, [float(x) for x in row]) for n, row in enumerate(rows)], "id int, features array<float>")
    got = {(r.u, r.rank): (r.i, r.score) for r in top_unrated(frame(users), frame(items), spark.createDataFrame(sorted(rated), "u int, i int"), k).collect()}
    want = {}
    for u, factors in enumerate(users):
        best = sorted((-float(factors @ v), i) for i, v in enumerate(items) if (u, i) not in rated)[:k]
        want |= {(u, rank + 1): (i, -score) for rank, (score, i) in enumerate(best)}
    assert got == want


def test_recommend_businesses(spark, sf001):
    got = recommend_jobs.recommend_businesses(spark, sf001, k=3).toPandas()
    train = clean_ratings(read_raw_ratings(spark, sf001, "train"), "train").toPandas()
    businesses, rated = train.business_id.nunique(), train.groupby("user_id").business_id.apply(set)
    want = {(user, rank + 1) for user, own in rated.items() for rank in range(min(3, businesses - len(own)))}
    assert set(zip(got.user_id, got["rank"], strict=True)) == want and len(got) == len(want)
    assert not any(b in rated[u] for u, b in zip(got.user_id, got.business_id, strict=True))
    assert not got.duplicated(["user_id", "business_id"]).any()
    assert (got.sort_values(["user_id", "rank"]).groupby("user_id").score.diff().dropna() <= 0).all()
    # the recommended businesses are rated no lower than what the users haven't rated on average
    n, total = train.groupby("business_id").stars.mean(), train.user_id.nunique()
    unrated = total - train.groupby("business_id").user_id.nunique()
    assert got.business_id.map(n).mean() >= (n * unrated).sum() / unrated.sum()


def planted(spark, test_stars):
    """Made-up ratings that follow the user and the business."""
    rows = [(f"u{u}", f"b{b}", float(1 + (u % 3) + (b % 3))) for u in range(24) for b in range(18) if (u * 7 + b * 5) % 4]
    test = [(f"u{u}", f"b{u % 18}", test_stars) for u in range(24) if (u * 12) % 4 == 0] + [("new", "b1", 1.0), ("u1", "new", 1.0)]
    schema = "user_id string, business_id string, stars double"
    return spark.createDataFrame(rows, schema).persist(), spark.createDataFrame(test, schema)


def test_selection_ignores_test_ratings_and_keeps_the_model(spark, tmp_path):
    chosen = []
    for name, stars in (("a", 1.0), ("b", 5.0)):
        train, test = planted(spark, stars)
        vocab = recommend.id_vocabulary(train, test).persist()
        path = str(tmp_path / name)
        rows = select_regularisation(train, test, vocab, [0.05, 5.0], 5, path, rank=3, iterations=5).collect()
        assert [r.regularisation for r in rows] == [0.05, 5.0] and sum(r.chosen for r in rows) == 1
        assert all(r.n_test == 24 for r in rows)
        chosen.append([(r.chosen, round(r.validation_rmse, 6)) for r in rows])
        best = next(r for r in rows if r.chosen)
        model, words = load_model(spark, path)
        scores = recommend.predict_als(model, recommend.warm_pairs(train, test), words, clamp_scores=False)
        assert recommend.prediction_error(scores, test).first()["rmse"] == pytest.approx(best.test_rmse, abs=1e-6)
    assert chosen[0] == chosen[1] and chosen[0][0][0]


def test_folds_do_not_depend_on_the_split(spark):
    train, _ = planted(spark, 3.0)
    folds = lambda df: {(r.user_id, r.business_id): r.fold for r in df.select("*", fold_of(5).alias("fold")).collect()}
    assert folds(train) == folds(train.repartition(7, F.rand(1))) and len(set(folds(train).values())) == 5
