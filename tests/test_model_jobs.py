"""Tests for modelling jobs against closed-form solutions, stored scores and held-out accuracy thresholds."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from lintel.plans import classification, explanation, regression, sql, streams
from tests.invented_homes import generate_homes
from tests.support import (
    design_matrix,
    expected_frame,
    fit_reference_logistic,
    pairwise_auc,
    ridge,
    rows,
    run_sql,
)

parametrize_datasets = pytest.mark.parametrize(
    "homes", ["sample_dir", "odd_dir"], indirect=True
)


class Homes:
    """Cleaned homes and listings from one data directory, as pandas DataFrames."""

    def __init__(self, data_dir):
        self.dir = data_dir
        self.cleaned = (
            expected_frame(data_dir, "clean_homes").set_index("home_id").sort_index()
        )
        self.label = (
            self.cleaned.sale_price > self.cleaned.sale_price.median()
        ).astype(int)
        query = f"SELECT * REPLACE (trunc({sql.load_statement('condition_number')}) AS overall_cond) FROM listing_feed"
        self.listings = (
            run_sql(data_dir, query).df().set_index("delivery_id").sort_index()
        )
        self.features = design_matrix(self.cleaned, self.cleaned, self.cleaned)
        self.listing_features = design_matrix(self.cleaned, self.cleaned, self.listings)


@pytest.fixture
def homes(request):
    return Homes(request.getfixturevalue(getattr(request, "param", "sample_dir")))


def to_indexed_pandas(df, index_col="home_id"):
    return df.toPandas().set_index(index_col).sort_index()


def assert_held_out_quality(scores, homes, accuracy, auc):
    assert scores.label.tolist() == homes.label.tolist()
    assert (scores.predicted_class == (scores.probability > 0.5)).all()
    test_scores = scores[scores.split == "test"]
    assert len(test_scores) == math.ceil(len(scores) / 5)
    assert (test_scores.predicted_class == test_scores.label).mean() >= accuracy
    assert pairwise_auc(test_scores.label, test_scores.probability) >= auc


@parametrize_datasets
@pytest.mark.parametrize(
    "job, alpha", [(regression.ols_coefficients, 0), (regression.ridge_coefficients, 1)]
)
def test_coefficients_match_closed_form_solution(spark, homes, job, alpha):
    actual = to_indexed_pandas(job(spark, homes.dir), "feature")
    coefficients, intercept = ridge(homes.features, homes.cleaned.sale_price, alpha)
    assert len(actual) == len(coefficients) + 1
    np.testing.assert_allclose(
        actual.coefficient[homes.features.columns], coefficients, rtol=1e-7, atol=1e-5
    )
    assert actual.coefficient["(intercept)"] == pytest.approx(intercept)
    if "magnitude_rank" in actual:
        ranked = actual.dropna().sort_values("magnitude_rank")
        assert ranked.coefficient.abs().round(4).is_monotonic_decreasing and len(
            ranked
        ) == len(coefficients)


@parametrize_datasets
def test_vif_matches_per_feature_regression(spark, homes):
    actual = to_indexed_pandas(
        regression.variance_inflation(spark, homes.dir), "feature"
    )
    assert set(actual.index) == set(homes.features.columns)
    for name, values in homes.features.items():
        other_features = homes.features.drop(columns=name)
        residuals = (
            values
            - other_features @ np.linalg.lstsq(other_features, values, rcond=1e-9)[0]
        )
        if values.nunique() == 1 or residuals.var() < 1e-8 * values.var():
            assert actual.status[name] == (
                "constant" if values.nunique() == 1 else "collinear"
            )
            assert pd.isna(actual.vif[name])
        else:
            assert tuple(actual.loc[name]) == (
                "ok",
                pytest.approx(values.var() / residuals.var()),
            )


@parametrize_datasets
def test_influence_diagnostics_match_hat_matrix_reference(spark, homes):
    imputed = homes.cleaned.fillna(
        homes.cleaned.median(numeric_only=True).fillna(0)
    ).query("sale_price > 0")
    prepared = imputed.assign(
        lot_area=np.log(imputed.lot_area.clip(lower=1)), has_pool=imputed.pool_area > 0
    )
    x = design_matrix(prepared, prepared, prepared).assign(one=1.0).to_numpy()
    log_price = np.log(imputed.sale_price)
    hat_matrix = x @ np.linalg.pinv(x, rcond=1e-9)
    residual = log_price - hat_matrix @ log_price
    leverage = np.diag(hat_matrix)
    rank = round(np.trace(hat_matrix))
    error_variance = (residual**2).sum() / (len(imputed) - rank)
    one_minus_leverage = np.where(leverage > 0.999999, np.nan, 1 - leverage)

    actual = to_indexed_pandas(regression.diagnose_log_price_model(spark, homes.dir))
    cooks_distance = (
        residual**2 * leverage / (rank * error_variance * one_minus_leverage**2)
    )
    expected = [log_price, hat_matrix @ log_price, residual, leverage, cooks_distance]
    np.testing.assert_allclose(actual, np.column_stack(expected), rtol=1e-6, atol=1e-9)


@parametrize_datasets
def test_listing_price_predictions_use_training_statistics(spark, homes):
    coefficients, intercept = ridge(homes.features, homes.cleaned.sale_price, 1)
    actual = to_indexed_pandas(
        regression.price_listings(spark, homes.dir), "delivery_id"
    )
    np.testing.assert_allclose(
        actual.predicted_price,
        homes.listing_features @ coefficients + intercept,
        rtol=1e-7,
    )


@parametrize_datasets
def test_logistic_probabilities_match_reference_model(spark, homes):
    actual = to_indexed_pandas(classification.logistic_probabilities(spark, homes.dir))
    for column, c in (("prob_baseline", 1), ("prob_strong", 0.01)):
        predict_proba = fit_reference_logistic(homes.features, homes.label, c)
        np.testing.assert_allclose(
            actual[column], predict_proba(homes.features), atol=2e-4
        )


@parametrize_datasets
def test_stream_scores_listings_exactly_once_with_saved_logistic_model(
    spark, homes, store
):
    streams.stream_score_listings(spark, homes.dir, store.root)
    actual = to_indexed_pandas(
        streams.stream_score_listings(spark, homes.dir, store.root), "delivery_id"
    )
    expected = fit_reference_logistic(homes.features, homes.label, 1)(
        homes.listing_features
    )
    np.testing.assert_allclose(actual.probability, expected, atol=2e-4)
    assert len(store.versions("logistic_model")) == 1


def test_regressor_metrics_match_stored_predictions(spark, homes, store):
    report = regression.train_price_regressors(spark, homes.dir, store.root).collect()
    predictions = store.read("price_predictions").toPandas()
    assert {row.model for row in report} == {"ols", "ridge"}
    for row in report:
        mse = ((predictions[row.model] - predictions.sale_price) ** 2).mean()
        assert (row.n_train, row.n_test) == (1200, 300)
        assert (row.test_mse, row.test_r2) == pytest.approx(
            (mse, 1 - mse / predictions.sale_price.var(ddof=0))
        )
        assert row.test_r2 >= 0.8 and set(row.top_features[:2]) == {
            "overall_qual",
            "gr_liv_area",
        }


def test_regression_recovers_signal_in_synthetic_data(spark, tmp_path):
    generate_homes(spark, 1500).drop("row_pos").write.parquet(
        str(tmp_path / "homes.parquet")
    )
    for row in regression.train_price_regressors(spark, str(tmp_path)).collect():
        assert row.test_r2 >= 0.86 and row.top_features[:2] == [
            "overall_qual",
            "gr_liv_area",
        ]


def test_classifier_metrics_match_stored_scores(spark, homes, store):
    report = to_indexed_pandas(
        classification.train_value_classifier(spark, homes.dir, store.root), "model"
    )
    scores = store.read("logistic_scores").toPandas()
    for name, row in report.iterrows():
        assert row.tp == ((scores[name] > 0.5) & (scores.label == 1)).sum()
        assert (row.n_train, row.tp + row.fp + row.fn + row.tn) == (1200, 300)
        assert (
            row.auc == pytest.approx(pairwise_auc(scores.label, scores[name]))
            and row.auc >= 0.92
        )
    interval = store.read("auc_difference").first()
    assert interval.observed_diff == pytest.approx(
        report.auc.baseline - report.auc.strong
    )
    expected_counts = {
        "train_class_balance": 2,
        "classification_report": 4,
        "threshold_sweep": 5,
    }
    assert {
        name: store.read(name).count() for name in expected_counts
    } == expected_counts
    assert store.read("roc_curve").where("fpr = 1 AND tpr = 1").count() == 1


@parametrize_datasets
def test_leaf_probability_equals_training_positive_rate(spark, homes, sample_dir):
    scores = to_indexed_pandas(classification.decision_tree_scores(spark, homes.dir))
    labels_by_leaf = scores[scores.split == "train"].groupby("leaf_id").label
    assert labels_by_leaf.ngroups <= 32 and labels_by_leaf.size().min() >= 10
    np.testing.assert_allclose(
        scores.probability, labels_by_leaf.mean()[scores.leaf_id]
    )
    if homes.dir == sample_dir:
        assert_held_out_quality(scores, homes, accuracy=0.76, auc=0.85)


def test_forest_scores_and_importances(spark, homes):
    assert_held_out_quality(
        to_indexed_pandas(classification.forest_scores(spark, homes.dir)),
        homes,
        accuracy=0.78,
        auc=0.9,
    )
    ranked = to_indexed_pandas(
        classification.forest_importances(spark, homes.dir), "importance_rank"
    )
    assert set(ranked.feature) == set(homes.features.columns)
    assert set(ranked.feature[:2]) == {"overall_qual", "gr_liv_area"}
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )


def test_reloaded_forest_scores_raw_listings(spark, homes):
    scores = to_indexed_pandas(
        classification.score_listings_saved_model(spark, homes.dir), "delivery_id"
    )
    assert scores.index.equals(homes.listings.index) and scores.probability.equals(
        scores.probability_before
    )
    prices = homes.listings.sale_price.dropna()
    assert (
        pairwise_auc(
            prices > homes.cleaned.sale_price.median(), scores.probability[prices.index]
        )
        >= 0.88
    )


def test_dropping_least_important_features_keeps_auc_within_tolerance(spark, homes):
    row = classification.feature_ablation(spark, homes.dir).first()
    assert (row.n_features, row.n_reduced) == (
        homes.features.shape[1],
        homes.features.shape[1] - 5,
    )
    assert set(row.dropped_features) < set(homes.features.columns) - {
        "overall_qual",
        "gr_liv_area",
    }
    assert min(row.auc_full, row.auc_reduced) >= 0.9 and abs(row.auc_difference) <= 0.03


def test_blocks_explanation_when_features_contain_pii(spark, odd_dir, store, tmp_path):
    # The phone number is synthetic test data.
    pii_expr = "IF(home_id = 9, 'Call 555-123-4567', neighborhood) AS neighborhood"
    raw_df = spark.read.parquet(f"{odd_dir}/homes.parquet")
    raw_df.selectExpr("home_id", pii_expr, *raw_df.columns[2:]).write.parquet(
        str(tmp_path / "homes.parquet")
    )
    actual = to_indexed_pandas(
        explanation.explain_predictions(spark, str(tmp_path), store.root)
    )
    assert actual.loc[9].tolist()[2:] == ["blocked", "null", "null", None, None]
    for row in actual.drop(index=9).itertuples():
        label = "High Value Home" if row.probability > 0.5 else "Low/Average Value Home"
        confidence = "medium" if 0.2 <= round(row.probability, 4) <= 0.8 else "high"
        assert (row.status, row.prediction_label, row.confidence_level) == (
            "pass",
            label,
            confidence,
        )
        assert (
            row.reply_t0 == row.reply_t7
            and json.loads(row.reply_t0)["prediction_label"] == label
        )
    assert store.read("explanations").count() == len(actual) == 120


@pytest.mark.slow
def test_boosting_scores(spark, homes):
    assert_held_out_quality(
        to_indexed_pandas(classification.boosting_scores(spark, homes.dir)),
        homes,
        accuracy=0.8,
        auc=0.9,
    )


@pytest.mark.slow
def test_tree_metrics_match_stored_scores(spark, homes, store):
    report = to_indexed_pandas(
        classification.train_tree_models(spark, homes.dir, store.root), "model"
    )
    test_scores = store.read("tree_scores").where("split = 'test'").toPandas()
    assert set(report.index) == set(classification.TREE_MODELS)
    for name, row in report.iterrows():
        assert row.test_accuracy == pytest.approx(
            ((test_scores[name] > 0.5) == test_scores.label).mean()
        )
        assert row.test_auc == pytest.approx(
            pairwise_auc(test_scores.label, test_scores[name])
        )
    assert (
        report.test_accuracy.min() >= 0.74 and report.train_accuracy.tree_full >= 0.98
    )
    assert report.test_auc[["forest", "boosting"]].min() >= 0.9
    assert store.read("forest_top_features").count() == 5


@pytest.mark.slow
def test_cross_validated_models(spark, homes):
    report = to_indexed_pandas(
        classification.cross_validate_models(spark, homes.dir), "model"
    )
    for name, min_auc in {
        "logistic": 0.93,
        "tree_controlled": 0.85,
        "forest": 0.91,
        "boosting": 0.91,
    }.items():
        row = report.loc[name]
        assert (row.n_train, len(row.fold_aucs)) == (1200, 5)
        assert (
            row.mean_auc == pytest.approx(np.mean(row.fold_aucs))
            and row.mean_auc >= min_auc
        )


@pytest.mark.slow
def test_learning_curve(spark, homes):
    curve = to_indexed_pandas(
        classification.learning_curve(spark, homes.dir), "train_pct"
    )
    assert curve.n_fit.tolist() == [240, 480, 720, 960, 1200]
    assert (
        curve.train_auc.min() >= 0.99
        and curve.test_auc.min() >= 0.87
        and curve.test_auc[100] >= 0.9
    )
