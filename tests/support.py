"""Assertion helpers and single-node reference implementations of the library's computations."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from lintel.plans import sql
from lintel.plans.housing import CATEGORIES


def run_sql(data_dir, statement):
    """Return a DuckDB relation for a SQL statement over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection.sql(statement)


def expected_frame(data_dir, name):
    """Run the reference SQL for a job or shared step and return a pandas DataFrame."""
    return run_sql(data_dir, sql.load_statement(name)).df()


def rows(df):
    """Collect a Spark DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected, source=""):
    """Assert that rows and duplicate counts match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted((_normalize_row(row) for row in side), key=_sort_key)
        for side in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{source} {len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{source} {got} instead of {wanted}"


def assert_matches_sql(df, data_dir, name):
    expected = run_sql(data_dir, sql.load_statement(name))
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall(), data_dir)


def pairwise_auc(labels, scores, weights=None):
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    weights = (
        np.ones(len(labels)) if weights is None else np.asarray(weights, dtype=float)
    )
    concordance = (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    return np.average(
        concordance, weights=np.outer(weights[labels == 1], weights[labels == 0])
    )


def design_matrix(cleaned_pdf, train_pdf, input_pdf):
    """Encode and standardise ``input_pdf`` using categories from ``cleaned_pdf`` and statistics from ``train_pdf``."""
    numeric_cols = [
        name
        for name in cleaned_pdf.columns
        if name not in ("home_id", "sale_price", "alley", *CATEGORIES)
    ]
    medians = train_pdf[numeric_cols].astype(float).median().fillna(0)

    def encode(pdf):
        indicators = {
            f"{column}_{level}": (pdf[column] == level).astype(float)
            for column in CATEGORIES
            for level in sorted(cleaned_pdf[column].dropna().unique())[1:]
        }
        return pd.concat(
            [pdf[numeric_cols].astype(float).fillna(medians), pd.DataFrame(indicators)],
            axis=1,
        )

    encoded_train = encode(train_pdf)
    return (encode(input_pdf) - encoded_train.mean()) / encoded_train.std(ddof=0).where(
        encoded_train.nunique() > 1, 1
    )


def ridge(features, target, alpha):
    """Fit ridge regression on centred features using SVD and return the coefficients and intercept."""
    n_features = features.shape[1]
    augmented_features = np.vstack([features, math.sqrt(alpha) * np.eye(n_features)])
    augmented_target = np.concatenate([target - np.mean(target), np.zeros(n_features)])
    return np.linalg.lstsq(augmented_features, augmented_target, rcond=1e-9)[
        0
    ], np.mean(target)


def fit_reference_logistic(features, labels, c):
    """Fit L2-regularised logistic regression and return a function that predicts probabilities."""

    def add_intercept(matrix):
        return np.column_stack([np.ones(len(matrix)), matrix])

    x = add_intercept(features)
    y = np.asarray(labels, dtype=float)
    penalty = np.diag([0.0] + [1 / c] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return lambda matrix: 1 / (1 + np.exp(-add_intercept(matrix) @ weights))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_row(row):
    return tuple(
        round(value.timestamp() * 1e6) if isinstance(value, datetime) else value
        for value in row
    )


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{x:.6e}") if abs(x) > 1e-9 else 0.0 for x in row if isinstance(x, float)
    ]


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
