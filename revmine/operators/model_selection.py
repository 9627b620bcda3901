"""Choosing a factor model's regularisation by cross-validation, and keeping the model.

Only training ratings take part in the choice. A rating's fold comes from a hash of
its user and business, so all settings are compared on the same folds and a rerun
gives the same ones, however the table is split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.operators.recommend import FactorModel, predict_als, prediction_error, train_als, warm_pairs

SELECTION_SCHEMA = "regularisation double, validation_rmse double, chosen boolean, n_test bigint, test_rmse double"


def fold_of(folds: int) -> Column:
    return F.pmod(F.xxhash64("user_id", "business_id"), F.lit(folds))


def validation_error(train: DataFrame, vocab: DataFrame, reg: float, folds: int, **setting: int) -> float | None:
    """Root mean squared error over all folds, each scored by a model fitted to the others.

    Ratings whose user or business the other folds lack are left out; None if nothing is left.
    """
    scored = []
    for fold in range(folds):
        rest, own = train.filter(fold_of(folds) != fold), train.filter(fold_of(folds) == fold)
        if rest.isEmpty() or own.isEmpty():
            continue
        model = train_als(rest, vocab, reg=reg, center_users=False, **setting)
        scored.append(predict_als(model, own, vocab, clamp_scores=False))
    return prediction_error(reduce(DataFrame.unionByName, scored), train).first()["rmse"] if scored else None


def save_model(model: FactorModel, vocab: DataFrame, path: str) -> None:
    """Write a model of plain stars and the ids of its users and businesses below ``path``."""
    model.als.write().save(f"{path}/factors")
    vocab.write.parquet(f"{path}/vocabulary")


def load_model(spark: SparkSession, path: str) -> tuple[FactorModel, DataFrame]:
    """The model and the vocabulary that :func:`save_model` wrote, as ``predict_als`` takes them."""
    return FactorModel(ALSModel.load(f"{path}/factors"), None), spark.read.parquet(f"{path}/vocabulary")


def select_regularisation(train: DataFrame, test: DataFrame, vocab: DataFrame, regularisations: list[float], folds: int,
                          path: str, **setting: int) -> DataFrame:
    """One row per regularisation; the one with the lowest validation error is chosen and its model saved at ``path``.

    Ties go to the larger regularisation. Each is then fitted to all training ratings
    and measured on the test pairs whose user and business both occur there. The test
    ratings play no part in the choice. Without any rating to validate on, the largest is chosen.
    """
    errors = {reg: validation_error(train, vocab, reg, folds, **setting) for reg in regularisations}
    best = min(errors, key=lambda reg: (errors[reg] is None, errors[reg] or 0.0, -reg))
    warm, rows = warm_pairs(train, test), []
    for reg, error in errors.items():
        model = train_als(train, vocab, reg=reg, center_users=False, **setting)
        measured = prediction_error(predict_als(model, warm, vocab, clamp_scores=False), test).first()
        rows.append((float(reg), error, reg == best, measured["n"], measured["rmse"]))
        if reg == best:
            save_model(model, vocab, path)
    return train.sparkSession.createDataFrame(rows, SELECTION_SCHEMA)
