"""Tests for encoders, estimators, model persistence and model selection on small synthetic datasets."""

import numpy as np
import pandas as pd
import pytest

from lintel.frames import create_small_dataframe
from lintel.models import selection
from lintel.models.base import fit_model
from lintel.models.features import Encoder
from lintel.models.linear import LeastSquares, Logistic
from lintel.models.selection import ClassificationTask
from lintel.operators.sampling import stratified_folds, train_test_split
from lintel.sources.scratch import checkpoint
from tests.support import fit_reference_logistic, pairwise_auc, rows


@pytest.fixture(scope="module")
def task(spark):
    """Build a task with one predictive feature, a noise feature with missing values and a categorical feature."""
    rng = np.random.default_rng(11)
    signal = rng.normal(size=400)
    noise = np.where(rng.random(400) < 0.3, np.nan, rng.normal(size=400))
    kind = rng.choice(["a", "b.c", "B'", None], 400)
    columns = range(400), signal, noise, kind, signal + rng.normal(0, 0.4, 400) > 0
    df = create_small_dataframe(
        spark,
        zip(*columns),
        "id bigint, signal double, `no.ise` double, kind string, label boolean",
    )
    df = checkpoint(
        train_test_split(df.withColumn("label", df.label.cast("int")).coalesce(2), "id")
    )
    return ClassificationTask(
        df, Encoder.discover(df, exclude=["id", "label", "split"]), "id"
    )


def test_encoder_imputes_scales_and_ignores_unseen_categories(spark, frame):
    schema = "x double, flat double, none double, c string"
    train_df = frame(
        schema,
        [
            (x, 0.1, None, c)
            for x, c in zip([1.0, 2.0, 3.0, 10.0, None], "aabbb", strict=True)
        ],
    )
    encoder = Encoder.discover(train_df).fit(train_df)
    imputed = np.array([1, 2, 3, 10, 2.5])
    (features,) = (
        encoder.encode(frame(schema, [(float("nan"), 2.1, 7.0, "new")]))
        .select("features")
        .first()
    )
    assert encoder.names == ["x", "flat", "none", "c_b"]
    assert features == pytest.approx(
        [(2.5 - imputed.mean()) / imputed.std(), 2, 7, -0.6 / 0.24**0.5]
    )
    assert Encoder.from_table(encoder.to_table(spark)) == encoder


def test_least_squares_gives_collinear_features_equal_coefficients(frame):
    linear_rows = [(i, i, 10 * i, 1, 4.0 * i + 3) for i in range(9)]
    df = frame(
        "id int, a int, b int, flat int, y double", [*linear_rows, (9, 4, 40, 1, None)]
    )
    model = fit_model(
        LeastSquares(), Encoder.discover(df, exclude=["id", "y"]), df, "id", "y"
    )
    assert model.coefficients[0] == pytest.approx(model.coefficients[1])
    assert model.coefficients[2] == 0
    assert model.score(df, "p").where("abs(p - (4 * a + 3)) > 1e-9").count() == 0


def test_compare_models_matches_hand_computed_metrics(frame):
    train_rows = [
        ("train", 1, 0.9, 0.5),
        ("train", 0, 0.6, 0.5),
        ("train", 0, 0.2, 0.5),
        ("train", 1, 0.7, 0.5),
    ]
    test_rows = [
        ("test", label, score, 0.5)
        for label, score in [(1, 0.8), (1, 0.4), (0, 0.4), (0, 0.1), (0, 0.6)]
    ]
    scores = frame(
        "split string, label int, sharp double, flat double", train_rows + test_rows
    )
    # Of the six positive-negative test pairs, 'sharp' ranks four correctly and ties one.
    assert rows(selection.compare_models(scores, ["sharp", "flat"])) == [
        ("flat", 4, 5, 0.5, 0.6, 0.5),
        ("sharp", 4, 5, 0.75, 0.6, 0.75),
    ]


def test_cross_validation_matches_per_fold_reference_models(task):
    folds = stratified_folds(task.train, "id", "label", 3).toPandas()
    raw = pd.concat(
        [
            folds[["signal", "no.ise"]],
            pd.get_dummies(folds.kind, drop_first=True, dtype=float),
        ],
        axis=1,
    )
    expected = []
    for fold in range(3):
        held_out = folds.fold == fold
        imputed = raw.fillna(raw[~held_out].median())
        scaled = (imputed - imputed[~held_out].mean()) / imputed[~held_out].std(ddof=0)
        predict_proba = fit_reference_logistic(
            scaled[~held_out], folds.label[~held_out], c=1
        )
        expected.append(
            pairwise_auc(folds.label[held_out], predict_proba(scaled[held_out]))
        )
    row = selection.cross_validate(task, {"logistic": Logistic()}, k=3).first()
    assert row.fold_aucs == pytest.approx(expected)
    assert (row.n_train, row.mean_auc, row.std_auc) == pytest.approx(
        (320, np.mean(expected), np.std(expected))
    )


def test_learning_curve_uses_exact_sample_sizes(task):
    curve = (
        selection.learning_curve(task, Logistic(), percents=[0, 33, 100])
        .orderBy("train_pct")
        .collect()
    )
    assert [(row.n_fit, row.n_test) for row in curve] == [(0, 80), (105, 80), (320, 80)]
    assert (curve[0].train_auc, curve[0].test_auc) == (None, None)
    assert curve[2].test_auc > 0.9
