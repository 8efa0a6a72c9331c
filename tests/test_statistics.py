"""Tests for quantiles, profiles, correlations and chart tables against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lintel.operators import profiling, quantiles
from lintel.operators.quantiles import OrderStatistics
from lintel.plans import charts as chart_jobs
from lintel.plans import exploration
from tests.support import assert_same_rows, expected_frame, rows

NAN = float("nan")


@pytest.fixture(params=[0, quantiles.FETCH_LIMIT])
def either_finish(request, monkeypatch):
    """Cover both ways an order-statistic search can end: binning alone or collecting the remaining values."""
    monkeypatch.setattr(quantiles, "FETCH_LIMIT", request.param)


@pytest.fixture
def awkward(frame):
    """Build edge-case columns: heavily tied, missing depending on another column, constant and entirely missing."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=3000)
    pdf = pd.DataFrame(
        {
            "x.y": x + 1e9,
            "curved": np.where(
                rng.random(3000) < 0.1, NAN, np.exp(3 * x + rng.normal(size=3000))
            ),
            "zeros": np.where(rng.random(3000) < 0.003, np.abs(x), 0.0),
            "rare": np.where(np.abs(x) < 0.01, x + rng.normal(size=3000) / 200, NAN),
            "flat": 0.1,
            "empty": NAN,
        }
    )
    return pdf, frame(
        ", ".join(f"`{name}` double" for name in pdf), pdf.itertuples(index=False)
    )


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=3, max_size=25)
)
def test_order_statistics_handle_arbitrary_finite_doubles(frame, either_finish, values):
    middle = len(values) // 2
    actual = OrderStatistics.of(
        frame("x double", [(x,) for x in values]), ["x"]
    ).values_at({"x": [0, 1, middle]})
    assert actual["x"] == {rank: sorted(values)[rank] for rank in (0, 1, middle)}


def test_quantiles_stay_exact_over_many_passes(awkward, either_finish, monkeypatch):
    monkeypatch.setattr(quantiles, "BINS_PER_PASS", 16)
    pdf, df = awkward
    probs = [0, 0.025, 0.5, 0.999, 1]
    actual = OrderStatistics.of(df, df.columns).quantiles(probs)
    assert actual.pop("empty") == [None] * 5
    for name, values in actual.items():
        assert values == pytest.approx(
            np.nanquantile(pdf[name], probs).tolist(), rel=1e-14
        )


def test_order_statistics_handle_bigint_boundary_values(frame, either_finish):
    values = [-(2**63), -(2**63) + 1, 0, 2**63 - 3, 2**63 - 2, 2**63 - 1]
    actual = OrderStatistics(frame("x bigint", [(x,) for x in values])).values_at(
        {"x": range(6)}
    )
    assert actual["x"] == dict(enumerate(values))


def test_initial_scan_computes_missing_counts_moments_and_value_counts(frame):
    df = frame("x double", [(x,) for x in (1.0, 3.0, 3.0, NAN, None, float("inf"))])
    statistics = OrderStatistics.of(df, ["x"], {"is_three": "int(x <=> 3)"})
    assert (statistics.n_rows, statistics.count("x"), statistics.gaps("x")) == (6, 3, 2)
    assert statistics.moments("x", fill=1.0) == pytest.approx((5 / 3, 8 / 9))
    assert statistics.tallies("is_three") == {0: 4, 1: 2}


def test_group_quantiles_handle_skewed_and_null_keys(frame, many_ranges):
    groups = {"big": [i * i % 97 for i in range(400)], None: [1, 2, 3, 10], "one": [4]}
    df = frame(
        "g string, x double",
        [(g, x) for g, xs in groups.items() for x in [*xs, None, NAN]],
    )
    expected = [
        (g, len(xs), *np.quantile(xs, [0.25, 0.5, 0.75])) for g, xs in groups.items()
    ]
    assert_same_rows(quantiles.group_quantiles(df, ["g"], "x").collect(), expected)


def test_profile_numeric_handles_small_and_all_null_columns(frame):
    df = frame(
        "x double, none int", [(x, None) for x in (1.0, 2.0, 3.0, 10.0, NAN, None)]
    )
    empty, x = (
        profiling.profile_numeric(df, ["x", "none"]).orderBy("column_name").collect()
    )
    assert (x.n_values, x.n_missing, x.q1, x.median, x.q3, x.n_outliers) == (
        4,
        2,
        1.75,
        2.5,
        4.75,
        1,
    )
    assert (x.skewness, x.outlier_pct) == pytest.approx((1.763632614803888, 100 / 6))
    assert (
        empty.n_values,
        empty.mean,
        empty.median,
        empty.skewness,
        empty.n_outliers,
    ) == (0, None, None, None, 0)


def test_class_balance_includes_absent_class(frame):
    balance = profiling.class_balance(
        frame("label int", [(0,), (0,), (None,)]), "label"
    )
    assert rows(balance) == [(0, 2, 100.0, False), (1, 0, 0.0, True)]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
class TestApproximateJobs:
    def test_group_quartiles_are_within_rank_error_bound(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        homes = expected_frame(data_dir, "tidy_homes")
        report = exploration.approx_group_quartiles(spark, data_dir).collect()
        counts = homes.groupby("neighborhood")[
            ["sale_price", "gr_liv_area", "lot_area"]
        ].count()
        assert len(report) == np.count_nonzero(counts)
        for row in report:
            values = homes.loc[
                homes.neighborhood == row.neighborhood, row.column_name
            ].dropna()
            assert row.n_values == len(values)
            for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
                assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
                assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1

    def test_spearman_matches_pandas_within_tolerance(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        numeric_pdf = expected_frame(data_dir, "tidy_homes").select_dtypes("number")
        exact = numeric_pdf.corr("spearman")
        pairs = exploration.approx_spearman_matrix(spark, data_dir).collect()
        assert len(pairs) == 55
        for a, b, n_pairs, rho in pairs:
            assert n_pairs == len(numeric_pdf[[a, b]].dropna())
            assert (
                rho is None
                if math.isnan(exact.loc[a, b])
                else abs(rho - exact.loc[a, b]) <= 0.01
            )

    def test_kde_error_is_within_one_percent_of_peak_density(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        homes = expected_frame(data_dir, "unique_homes")
        curves = (
            chart_jobs.approx_density_curve(spark, data_dir)
            .toPandas()
            .sort_values("point_no")
        )
        assert len(curves) == 400
        for name, curve in curves.groupby("column_name"):
            values = homes[name].dropna().to_numpy(dtype=float)
            grid = np.linspace(values.min(), values.max(), 200)
            h = values.std(ddof=1) * len(values) ** -0.2
            exact = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).mean(axis=1) / (
                h * math.sqrt(math.tau)
            )
            np.testing.assert_allclose(curve.x, grid)
            np.testing.assert_allclose(curve.bandwidth, h)
            np.testing.assert_allclose(curve.density, exact, atol=0.01 * exact.max())
