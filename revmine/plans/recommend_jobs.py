"""Recommender jobs over the training and held-out rating exports.

Both exports are cleaned first (header lines dropped, star text parsed,
unreadable or out-of-range stars dropped, one rating per pair: the highest).
Prediction jobs write a CSV of predictions and a JSON file with their error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators import recommend as C
from revmine.operators.model_selection import select_regularisation
from revmine.operators.recommendations import top_unrated
from revmine.plans.ingest_jobs import CLEAN_RATINGS_CTE
from revmine.session import checkpoint_root, run_path
from revmine.sources import sinks
from revmine.sources.ingest import clean_ratings
from revmine.sources.tables import read_raw_ratings

RANK, ITERATIONS, REG, SEED = 5, 10, 0.3, 0
USER_NEIGHBOURS = 30
ITEM_NEIGHBOURS = 5


def _ratings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    train = clean_ratings(read_raw_ratings(spark, folder, "train"), "train").persist()
    test = clean_ratings(read_raw_ratings(spark, folder, "test"), "test").persist()
    return train, test


def _write_predictions(spark: SparkSession, name: str, predictions: DataFrame, test: DataFrame,
                       output: str | None) -> DataFrame:
    """Write ``user_id,business_id,prediction`` as CSV and the error as JSON; return the predictions."""
    base = output or run_path(spark, name)
    predictions = predictions.checkpoint()
    sinks.write_csv(predictions, f"{base}/predictions", ["user_id", "business_id"],
                    ["user_id", "business_id", "prediction"])
    sinks.write_json_object(C.prediction_error(predictions, test), f"{base}/error")
    return predictions


def id_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense, reversible int codes for the user and business ids of both exports."""
    return C.id_vocabulary(*_ratings(spark, folder))


def als_model_factors(spark: SparkSession, folder: str) -> DataFrame:
    """User and business factors of a rank-5 ALS model fitted to the training ratings."""
    train, test = _ratings(spark, folder)
    vocab = C.id_vocabulary(train, test).checkpoint()
    return C.als_factors(C.train_als(train, vocab, RANK, ITERATIONS, REG, SEED), vocab)


def _als_scores(spark: SparkSession, folder: str, clamp_scores: bool) -> tuple[DataFrame, DataFrame]:
    train, test = _ratings(spark, folder)
    vocab = C.id_vocabulary(train, test).checkpoint()
    model = C.train_als(train, vocab, RANK, ITERATIONS, REG, SEED)
    warm = C.warm_pairs(train, test)
    return C.predict_als(model, warm, vocab, clamp_scores), test


def als_predictions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """ALS scores, clamped to [1, 5], for every warm test pair; CSV and error written."""
    preds, test = _als_scores(spark, folder, clamp_scores=True)
    return _write_predictions(spark, "als_predictions", preds, test, output)


def als_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the unclamped ALS scores on the warm test pairs."""
    preds, test = _als_scores(spark, folder, clamp_scores=False)
    return C.prediction_error(preds, test)


def recommend_businesses(spark: SparkSession, folder: str, k: int = 10, output: str | None = None) -> DataFrame:
    """For every user, the k businesses not rated yet that the factorisation scores highest; written as a table."""
    train = _ratings(spark, folder)[0]
    vocab = C.id_vocabulary(train, train).checkpoint()
    model = C.train_als(train, vocab, RANK, ITERATIONS, REG, SEED)
    rated = C.encode(train, vocab).select("u", "i")
    best = C.decode(top_unrated(model.als.userFactors, model.als.itemFactors, rated, k), vocab)
    path = output or run_path(spark, "recommend_businesses")
    best.select("user_id", F.col("rank").cast("int").alias("rank"), "business_id", "score").write.parquet(path)
    return spark.read.parquet(path)


def als_model_selection(spark: SparkSession, folder: str, regularisations: tuple[float, ...] = (0.2, 0.3), folds: int = 5,
                        output: str | None = None) -> DataFrame:
    """Validation and test error for each regularisation; the model of the best by validation is saved."""
    train, test = _ratings(spark, folder)
    vocab = C.id_vocabulary(train, test).checkpoint()
    path = output or run_path(spark, "als_model_selection")
    return select_regularisation(train, test, vocab, list(regularisations), folds, path, rank=RANK, iterations=ITERATIONS, seed=SEED)


def user_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ratings and mean rating of each training user."""
    return C.user_means(_ratings(spark, folder)[0])


def business_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raters and mean rating of each training business."""
    return C.business_means(_ratings(spark, folder)[0])


def centered_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each training rating with its deviation from the user's mean."""
    return C.center_ratings(_ratings(spark, folder)[0])


def cold_start_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each test pair classified by whether its user and business occur in training."""
    return C.cold_start_split(*_ratings(spark, folder))


def user_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of centred ratings between each test user and each rater of the target."""
    return C.user_similarity(*_ratings(spark, folder))


def user_neighbours(spark: SparkSession, folder: str, n: int = USER_NEIGHBOURS) -> DataFrame:
    """The n raters most similar to the user, per test pair, by signed weight."""
    return C.user_neighbours(*_ratings(spark, folder), n=n)


def user_cf_predictions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """User-based predictions with 30 neighbours; CSV and error written."""
    train, test = _ratings(spark, folder)
    return _write_predictions(spark, "user_cf_predictions", C.predict_user_cf(train, test, USER_NEIGHBOURS),
                              test, output)


def user_cf_all_raters(spark: SparkSession, folder: str) -> DataFrame:
    """User-based predictions over every rater, unclamped."""
    return C.predict_user_cf_all(*_ratings(spark, folder))


def user_cf_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the 30-neighbour user-based predictions."""
    train, test = _ratings(spark, folder)
    return C.prediction_error(C.predict_user_cf(train, test, USER_NEIGHBOURS), test)


def user_cf_all_raters_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the all-raters user-based predictions, to compare with the 30-neighbour variant."""
    train, test = _ratings(spark, folder)
    return C.prediction_error(C.predict_user_cf_all(train, test), test)


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson weight between the target and each other business the user rated."""
    return C.item_similarity(*_ratings(spark, folder))


def item_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The target business's mean rating from users other than the one predicted."""
    return C.item_baseline(*_ratings(spark, folder))


def item_neighbours(spark: SparkSession, folder: str, n: int = ITEM_NEIGHBOURS) -> DataFrame:
    """The n businesses of the user most similar to the target, by signed weight."""
    return C.item_neighbours(*_ratings(spark, folder), n=n)


def item_cf_predictions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Item-based predictions with 5 neighbours; CSV and error written."""
    train, test = _ratings(spark, folder)
    return _write_predictions(spark, "item_cf_predictions", C.predict_item_cf(train, test, ITEM_NEIGHBOURS),
                              test, output)


def item_cf_centered_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Item-based predictions from neighbour deviations, clamped to the star scale."""
    train, test = _ratings(spark, folder)
    return C.predict_item_cf(train, test, ITEM_NEIGHBOURS, centered=True)


def item_cf_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the 5-neighbour item-based predictions."""
    train, test = _ratings(spark, folder)
    return C.prediction_error(C.predict_item_cf(train, test, ITEM_NEIGHBOURS), test)


def item_cf_centered_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the centred item-based predictions."""
    train, test = _ratings(spark, folder)
    return C.prediction_error(C.predict_item_cf(train, test, ITEM_NEIGHBOURS, centered=True), test)


def recommender_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """``method, n, rmse`` for ALS (warm pairs), user-based and item-based filtering."""
    train, test = _ratings(spark, folder)
    vocab = C.id_vocabulary(train, test).checkpoint()
    model = C.train_als(train, vocab, RANK, ITERATIONS, REG, SEED)
    methods = {
        "als": C.predict_als(model, C.warm_pairs(train, test), vocab, True),
        "user_cf": C.predict_user_cf(train, test, USER_NEIGHBOURS),
        "item_cf": C.predict_item_cf(train, test, ITEM_NEIGHBOURS),
    }
    rows = None
    for name, preds in methods.items():
        err = C.prediction_error(preds, test).select(F.lit(name).alias("method"), "n", "rmse")
        rows = err if rows is None else rows.unionByName(err)
    return rows


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), stating each formula directly over the cleaned ratings.
# ---------------------------------------------------------------------------

BASE_CTE = f"""{CLEAN_RATINGS_CTE},
umean AS (SELECT user_id, count(*) AS n, avg(stars) AS m FROM train GROUP BY user_id),
bmean AS (SELECT business_id, count(*) AS n, avg(stars) AS m FROM train GROUP BY business_id),
dev AS (SELECT t.user_id, t.business_id, t.stars, t.stars - u.m AS d FROM train t JOIN umean u USING (user_id)),
warm AS (
    SELECT user_id, business_id FROM test
    WHERE user_id IN (SELECT user_id FROM train) AND business_id IN (SELECT business_id FROM train)
),
targets AS (SELECT * FROM warm WHERE (user_id, business_id) NOT IN (SELECT user_id, business_id FROM train))"""

USER_WEIGHTS_CTE = f"""{BASE_CTE},
raters AS (
    SELECT t.user_id, t.business_id, d.user_id AS v, d.d AS dvi
    FROM targets t JOIN dev d ON d.business_id = t.business_id AND d.user_id <> t.user_id
),
uv AS (SELECT DISTINCT user_id, v FROM raters),
mom AS (
    SELECT uv.user_id, uv.v, sum(a.d * b.d) AS num, sum(a.d * a.d) AS su, sum(b.d * b.d) AS sv
    FROM uv JOIN dev a ON a.user_id = uv.user_id JOIN dev b ON b.user_id = uv.v AND b.business_id = a.business_id
    GROUP BY uv.user_id, uv.v
),
uw AS (
    SELECT uv.user_id, uv.v, CASE WHEN su > 0 AND sv > 0 THEN num / sqrt(su * sv) ELSE 0.0 END AS w
    FROM uv LEFT JOIN mom USING (user_id, v)
),
ranked AS (
    SELECT r.user_id, r.business_id, r.v, uw.w, r.dvi,
           row_number() OVER (PARTITION BY r.user_id, r.business_id
                              ORDER BY round(uw.w, 9) DESC, r.dvi DESC, r.v ASC) AS rk
    FROM raters r JOIN uw USING (user_id, v)
),
cf AS (
    SELECT user_id, business_id, sum(w * dvi) AS num, sum(abs(w)) AS den FROM ranked
    WHERE rk <= {USER_NEIGHBOURS} GROUP BY user_id, business_id
),
user_pred AS (
    SELECT t.user_id, t.business_id, t.stars AS truth,
        CASE WHEN u.m IS NULL AND b.m IS NULL THEN 3.0
             WHEN b.m IS NULL THEN u.m
             WHEN u.m IS NULL THEN b.m
             WHEN k.stars IS NOT NULL THEN k.stars
             WHEN cf.den > 0 THEN least(5.0, greatest(1.0, u.m + cf.num / cf.den))
             ELSE u.m END AS prediction
    FROM test t LEFT JOIN umean u USING (user_id) LEFT JOIN bmean b USING (business_id)
    LEFT JOIN train k USING (user_id, business_id) LEFT JOIN cf USING (user_id, business_id)
)"""

ITEM_WEIGHTS_CTE = f"""{BASE_CTE},
terms AS (
    SELECT p.user_id, p.business_id, o.business_id AS j, o.stars AS r_uj
    FROM warm p JOIN train o ON o.user_id = p.user_id AND o.business_id <> p.business_id
),
co AS (
    SELECT t.user_id, t.business_id, t.j, x.stars AS x, y.stars AS y
    FROM terms t JOIN train x ON x.business_id = t.business_id AND x.user_id <> t.user_id
    JOIN train y ON y.business_id = t.j AND y.user_id = x.user_id
),
co_means AS (SELECT user_id, business_id, j, avg(x) AS mx, avg(y) AS my FROM co GROUP BY user_id, business_id, j),
pear AS (
    SELECT user_id, business_id, j, sum((x - mx) * (y - my)) AS cov, sum((x - mx) * (x - mx)) AS vx,
           sum((y - my) * (y - my)) AS vy
    FROM co JOIN co_means USING (user_id, business_id, j) GROUP BY user_id, business_id, j
),
iw AS (
    SELECT t.user_id, t.business_id, t.j, t.r_uj,
           CASE WHEN p.j IS NULL THEN 0.0 WHEN p.vx = 0 OR p.vy = 0 THEN NULL
                ELSE p.cov / sqrt(p.vx * p.vy) END AS w
    FROM terms t LEFT JOIN pear p USING (user_id, business_id, j)
),
blocked AS (SELECT DISTINCT user_id, business_id FROM iw WHERE w IS NULL),
iranked AS (
    SELECT iw.*, row_number() OVER (PARTITION BY user_id, business_id ORDER BY round(w, 9) DESC, j ASC) AS rk
    FROM iw WHERE (user_id, business_id) NOT IN (SELECT user_id, business_id FROM blocked)
),
base AS (
    SELECT p.user_id, p.business_id, count(o.user_id) AS n_others,
           CASE WHEN count(o.user_id) > 0 THEN avg(o.stars) ELSE 0.0 END AS base
    FROM warm p LEFT JOIN train o ON o.business_id = p.business_id AND o.user_id <> p.user_id
    GROUP BY p.user_id, p.business_id
),
isums AS (
    SELECT r.user_id, r.business_id, sum(r.w * r.r_uj) AS num, sum(abs(r.w)) AS den,
           sum(r.w * (r.r_uj - b.m)) AS cnum
    FROM iranked r JOIN bmean b ON b.business_id = r.j WHERE rk <= {ITEM_NEIGHBOURS}
    GROUP BY r.user_id, r.business_id
),
item_pred AS (
    SELECT t.user_id, t.business_id, t.stars AS truth,
        CASE WHEN b.base IS NULL THEN 3.0
             WHEN k.user_id IS NOT NULL THEN b.base
             WHEN s.den > 0 THEN b.base + s.num / s.den
             ELSE b.base END AS prediction,
        CASE WHEN b.base IS NULL THEN 3.0
             WHEN k.user_id IS NOT NULL THEN least(5.0, greatest(1.0, b.base))
             WHEN s.den > 0 THEN least(5.0, greatest(1.0, b.base + s.cnum / s.den))
             ELSE least(5.0, greatest(1.0, b.base)) END AS centered
    FROM test t LEFT JOIN base b USING (user_id, business_id)
    LEFT JOIN blocked k USING (user_id, business_id) LEFT JOIN isums s USING (user_id, business_id)
)"""

ID_VOCABULARY_SQL = f"""WITH {CLEAN_RATINGS_CTE},
users AS (SELECT DISTINCT user_id AS id FROM clean_ratings),
items AS (SELECT DISTINCT business_id AS id FROM clean_ratings)
SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx FROM users
UNION ALL
SELECT 'business' AS kind, id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx FROM items
"""

USER_MEAN_RATINGS_SQL = f"WITH {BASE_CTE}\nSELECT user_id, CAST(n AS BIGINT) AS n, m AS mean_stars FROM umean\n"
BUSINESS_MEAN_RATINGS_SQL = (
    f"WITH {BASE_CTE}\nSELECT business_id, CAST(n AS BIGINT) AS n, m AS mean_stars FROM bmean\n"
)
CENTERED_RATINGS_SQL = f"WITH {BASE_CTE}\nSELECT user_id, business_id, stars, d AS deviation FROM dev\n"
COLD_START_SPLIT_SQL = f"""WITH {BASE_CTE}
SELECT t.user_id, t.business_id,
    CASE WHEN u.m IS NULL AND b.m IS NULL THEN 'unseen_both' WHEN u.m IS NULL THEN 'unseen_user'
         WHEN b.m IS NULL THEN 'unseen_business' ELSE 'warm' END AS status,
    k.stars IS NOT NULL AS in_training
FROM test t LEFT JOIN umean u USING (user_id) LEFT JOIN bmean b USING (business_id)
LEFT JOIN train k USING (user_id, business_id)
"""
USER_SIMILARITY_SQL = f"WITH {USER_WEIGHTS_CTE}\nSELECT user_id, v AS other_user_id, w AS weight FROM uw\n"
USER_NEIGHBOURS_SQL = f"""WITH {USER_WEIGHTS_CTE}
SELECT user_id, business_id, v AS neighbour_id, w AS weight, dvi AS deviation, CAST(rk AS INTEGER) AS rank
FROM ranked WHERE rk <= {USER_NEIGHBOURS}
"""
USER_CF_PREDICTIONS_SQL = f"WITH {USER_WEIGHTS_CTE}\nSELECT user_id, business_id, prediction FROM user_pred\n"
USER_CF_RMSE_SQL = f"""WITH {USER_WEIGHTS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n, avg((prediction - truth) ^ 2) AS mse, sqrt(avg((prediction - truth) ^ 2)) AS rmse
FROM user_pred
"""
USER_CF_ALL_RATERS_SQL = f"""WITH {BASE_CTE},
allr AS (
    SELECT p.user_id, p.business_id, d.user_id AS v, d.d AS dvi
    FROM warm p JOIN dev d ON d.business_id = p.business_id
),
uv AS (SELECT DISTINCT user_id, v FROM allr),
mom AS (
    SELECT uv.user_id, uv.v, sum(a.d * b.d) AS num, sum(a.d * a.d) AS su, sum(b.d * b.d) AS sv
    FROM uv JOIN dev a ON a.user_id = uv.user_id JOIN dev b ON b.user_id = uv.v AND b.business_id = a.business_id
    GROUP BY uv.user_id, uv.v
),
uw AS (
    SELECT uv.user_id, uv.v, CASE WHEN su > 0 AND sv > 0 THEN num / sqrt(su * sv) ELSE 0.0 END AS w
    FROM uv LEFT JOIN mom USING (user_id, v)
),
s AS (
    SELECT a.user_id, a.business_id, sum(uw.w * a.dvi) AS num, sum(abs(uw.w)) AS den
    FROM allr a JOIN uw USING (user_id, v) GROUP BY a.user_id, a.business_id
)
SELECT t.user_id, t.business_id,
    CASE WHEN u.m IS NULL OR b.m IS NULL THEN 3.0 WHEN s.den > 0 THEN u.m + s.num / s.den ELSE u.m END AS prediction
FROM test t LEFT JOIN umean u USING (user_id) LEFT JOIN bmean b USING (business_id)
LEFT JOIN s USING (user_id, business_id)
"""
ITEM_SIMILARITY_SQL = (
    f"WITH {ITEM_WEIGHTS_CTE}\nSELECT user_id, business_id, j AS other_business_id, w AS weight FROM iw\n"
)
ITEM_BASELINE_SQL = f"WITH {ITEM_WEIGHTS_CTE}\nSELECT user_id, business_id, base, CAST(n_others AS BIGINT) AS n_others FROM base\n"
ITEM_NEIGHBOURS_SQL = f"""WITH {ITEM_WEIGHTS_CTE}
SELECT user_id, business_id, j AS neighbour_id, w AS weight, r_uj AS stars, CAST(rk AS INTEGER) AS rank
FROM iranked WHERE rk <= {ITEM_NEIGHBOURS}
"""
ITEM_CF_PREDICTIONS_SQL = f"WITH {ITEM_WEIGHTS_CTE}\nSELECT user_id, business_id, prediction FROM item_pred\n"
ITEM_CF_CENTERED_PREDICTIONS_SQL = (
    f"WITH {ITEM_WEIGHTS_CTE}\nSELECT user_id, business_id, centered AS prediction FROM item_pred\n"
)
ITEM_CF_RMSE_SQL = f"""WITH {ITEM_WEIGHTS_CTE}
SELECT CAST(count(*) AS BIGINT) AS n, avg((prediction - truth) ^ 2) AS mse, sqrt(avg((prediction - truth) ^ 2)) AS rmse
FROM item_pred
"""
