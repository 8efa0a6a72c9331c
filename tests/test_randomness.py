"""Tests that splits, folds, shuffles and synthetic tables are exactly sized, random and reproducible."""

import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest

from lintel.operators import sampling, synthesis
from lintel.plans import generation
from tests.invented_homes import NULL_FRACTIONS, generate_homes
from tests.support import expected_frame, rows


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: sampling.train_test_split(df, "id"),
        lambda df: sampling.stratified_folds(df, "id", "label"),
        lambda df: sampling.shuffle_rows(df.select("label")),
        lambda df: synthesis.inject_nulls(df, "id", {"label": 0.3}),
        lambda df: synthesis.inject_duplicates(df, "id"),
        lambda df: synthesis.linear_target(df, "id", 1, {"label": 2}, noise_sd=100),
    ],
)
def test_results_do_not_depend_on_row_order_or_partitioning(
    spark, many_ranges, operator
):
    df = spark.range(203).selectExpr("id", "int(id % 3 = 0) AS label")
    assert rows(operator(df.coalesce(1))) == rows(
        operator(df.orderBy("id", ascending=False).repartition(7))
    )


@pytest.mark.parametrize("n", [0, 1, 5, 6, 15, 35])
def test_split_holds_out_20_percent_rounded_up(spark, n):
    split_df = sampling.train_test_split(
        spark.range(n).selectExpr("string(id) AS name"), "name"
    )
    assert split_df.where("split = 'test'").count() == -(-n // 5)


def test_samples_with_same_purpose_are_nested(spark):
    df = spark.range(1000)
    predicates = sampling.ExactSampler(df, "id", ["p"]).winners(
        [("p", size) for size in (0, 1, 400, 2000)]
    )
    empty, single, partial, full = (
        {row.id for row in df.where(predicate).collect()} for predicate in predicates
    )
    assert empty < single < partial < full
    assert [len(sample) for sample in (empty, single, partial, full)] == [
        0,
        1,
        400,
        1000,
    ]


def test_inject_duplicates_copies_every_row_of_small_table(spark):
    assert sorted(
        row.id for row in synthesis.inject_duplicates(spark.range(3), "id").collect()
    ) == [0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
class TestJobs:
    @pytest.fixture(autouse=True)
    def load(self, request, tables):
        self.data_dir = request.getfixturevalue(tables)
        self.homes = (
            expected_frame(self.data_dir, "unique_homes")
            .set_index("home_id")
            .sort_index()
        )
        self.n = len(self.homes)

    def by_home(self, df):
        pdf = df.toPandas().set_index("home_id").sort_index()
        assert pdf.index.equals(self.homes.index)
        return pdf

    def assert_spread_evenly(self, sample_mask, fraction):
        for order in (self.homes.index, self.homes.sale_price.sort_values().index):
            for chunk in np.array_split(
                sample_mask[order].to_numpy(), max(1, self.n // 150)
            ):
                assert abs(chunk.sum() - fraction * len(chunk)) <= 2 * math.sqrt(
                    len(chunk)
                )

    def test_shuffle(self, spark):
        shuffled = (
            generation.shuffle_rows(spark, self.data_dir)
            .toPandas()
            .sort_values("row_pos")
        )
        raw = expected_frame(self.data_dir, "tidy_homes")
        assert shuffled.row_pos.tolist() == list(range(len(raw)))
        restored = shuffled.drop(columns="row_pos").sort_values(
            "home_id", ignore_index=True
        )
        assert restored.equals(raw.sort_values("home_id", ignore_index=True))
        assert abs(shuffled.row_pos.corr(shuffled.home_id)) < 5 / math.sqrt(len(raw))
        expected_adjacent = sum(
            k * (k - 1) for k in Counter(raw.home_id).values()
        ) / len(raw)
        assert (
            shuffled.home_id.diff() == 0
        ).sum() <= expected_adjacent + 4 * math.sqrt(expected_adjacent) + 1

    def test_injected_nulls(self, spark):
        actual = self.by_home(generation.inject_nulls(spark, self.data_dir))
        null_percents = {
            "overall_qual": 5,
            "gr_liv_area": 8,
            "year_built": 3,
            "full_bath": 6,
            "bedroom_abv_gr": 4,
        }
        for name, percent in null_percents.items():
            assert actual[name].isna().sum() == self.n * percent // 100
            assert (actual[name].isna() | (actual[name] == self.homes[name])).all()
        null_correlations = actual.isna().corr().to_numpy() - np.eye(5)
        assert np.abs(null_correlations).max() < 5 / math.sqrt(self.n)

    def test_injected_duplicates(self, spark):
        actual = generation.inject_duplicates(spark, self.data_dir).toPandas()
        assert Counter(Counter(actual.home_id).values()) == {1: self.n - 30, 2: 30}
        assert (
            actual.drop_duplicates()
            .set_index("home_id")
            .sort_index()
            .equals(self.homes)
        )

    def test_linear_target(self, spark):
        actual = self.by_home(generation.linear_target(spark, self.data_dir))
        homes = self.homes.fillna(0)
        size_effect = (
            75 * homes.gr_liv_area + 30 * homes.total_bsmt_sf + 8000 * homes.garage_cars
        )
        signal = (
            50_000
            + 18_000 * homes.overall_qual
            + size_effect
            - 300 * (2023 - homes.year_built)
        )
        np.testing.assert_allclose(actual.signal_value, signal)
        noise = (actual.target - signal)[signal.between(125_000, 725_000)]
        assert (noise.mean(), noise.std()) == pytest.approx(
            (0, 15_000), abs=75_000 / math.sqrt(len(noise))
        )
        assert actual.target.between(50_000, 800_000).all()

    def test_synthesized_columns_follow_their_distributions(self, spark):
        actual = (
            generation.synthesize_table(spark, self.data_dir).toPandas().astype(int)
        )
        assert sorted(actual.row_id) == list(range(1, self.n + 1))
        expected_cdfs = {
            "lot_area": lambda v: NormalDist(9, 0.5).cdf(math.log(v + 1)),
            "gr_liv_area": lambda v: NormalDist(1500, 400).cdf(v + 1),
            "year_built": lambda v: (v - 1899) / 123,
            "garage_cars": lambda v: (0.05, 0.2, 0.75, 0.95, 1)[v],
            "overall_cond": lambda v: v / 10,
            "pool_area": lambda v: 0.97 + 0.03 * max(v - 99, 0) / 700,
        }
        for name, cdf in expected_cdfs.items():
            empirical_cdf = (
                actual[name].value_counts(normalize=True).sort_index().cumsum()
            )
            assert max(
                abs(prob - cdf(value)) for value, prob in empirical_cdf.items()
            ) < 3 / math.sqrt(self.n)
        assert np.abs(actual.corr().to_numpy() - np.eye(7)).max() < 5 / math.sqrt(
            self.n
        )

    def test_generated_homes_have_exact_duplicate_and_null_counts(self, spark):
        actual = generate_homes(spark, self.n).toPandas().drop(columns="row_pos")
        distinct = actual.drop_duplicates()
        assert (len(actual), len(distinct)) == (self.n + 30, self.n)
        null_counts = {
            name: self.n * round(100 * fraction) // 100
            for name, fraction in NULL_FRACTIONS.items()
        }
        assert {
            name: n for name, n in distinct.isna().sum().items() if n
        } == null_counts
        assert distinct.overall_qual.corr(distinct.sale_price) > 0.55
