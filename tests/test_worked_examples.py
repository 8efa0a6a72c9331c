"""Test reports on small synthetic datasets against hand-calculated results."""

from math import sqrt

import pytest

from lintel.plans import charts, cleaning, evaluation, explanation, exploration
from tests import odd_tables
from tests.odd_tables import NAN, START
from tests.support import assert_same_rows


def make_home(
    home_id, neighborhood, bldg_type, quality, area, price, basement=500.0, alley=None
):
    """Build a home row with constant values for the remaining columns."""
    numeric_values = quality, "5", 1990, basement, area, 1, 2, 1.0, 0.0, 0.0, 900.0
    return home_id, neighborhood, bldg_type, None, *numeric_values, "Kin", alley, price


# Quality, area and price have means of 3.5, 2 and 8, and sums of squared deviations of 17.5, 30 and 52.
# The products of deviations sum to 15 (quality, area), -30 (area, price) and -9 (quality, price).
HOMES = [
    *[make_home(1, "Birch", "Row", 1, 1, 7, alley="Cinder")] * 3,
    make_home(2, "Birch", "Row", 2, 1, 9),
    make_home(3, "Ash", "Row", 3, 1, 8, basement=NAN),
    make_home(4, "ash", "Row", 4, 1, 13),
    make_home(5, "Ash", "Villa", 5, 1, 8),
    make_home(6, None, "Row", 6, 7, 3),
]
PEARSON = {
    "quality, area": 15 / sqrt(17.5 * 30),
    "area, price": -30 / sqrt(30 * 52),
    "quality, price": -9 / sqrt(17.5 * 52),
}
# Area ranks are 3, 3, 3, 3, 3, 6 and price ranks are 2, 5, 3.5, 6, 3.5, 1.
SPEARMAN = {
    "quality, area": 7.5 / sqrt(17.5 * 7.5),
    "area, price": -7.5 / sqrt(7.5 * 17),
    "quality, price": -3.5 / sqrt(17.5 * 17),
}

# (outcome, prob_a, prob_b): a probability of exactly 0.5 predicts 0, and model b never predicts 1.
SCORES = [(1, 0.9, 0.1), (1, 0.6, 0.5), (1, 0.5, NAN), (None, 0.9, 0.9)]
SCORES += [(0, 0.7, 0.2), (0, 0.1, None), (0, 0.2, 0.3), (0, 0.3, 0.4)]
PROMPTS = [
    "Predicted Class: 0\nPredicted Probability: 0.2",
    "Predicted Class: 0\nPredicted Probability: 0.1999",
    "Predicted Class: 1\nPredicted Probability: 0.8",
    "Predicted Class: 72\nPredicted Probability: 0.41.",
    None,
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = odd_tables.write(
        tmp_path_factory.mktemp("worked"),
        homes=HOMES,
        score_log=[
            (i, 1, START, 1, outcome, 1.0, 1.0, a, b)
            for i, (outcome, a, b) in enumerate(SCORES)
        ],
        explain_requests=[
            (i, None, START, "", prompt) for i, prompt in enumerate(PROMPTS)
        ],
    )
    return lambda job: job(spark, data_dir)


def make_correlation_diff_row(col_a, col_b, pair, rank):
    return (
        col_a,
        col_b,
        PEARSON[pair],
        SPEARMAN[pair],
        abs(PEARSON[pair] - SPEARMAN[pair]),
        rank,
    )


EXPECTED = {
    cleaning.null_drift: [
        ("neighborhood", 12.5, 16.6667, 4.1667),
        ("total_bsmt_sf", 12.5, 16.6667, 4.1667),
        ("alley", 62.5, 83.3333, 20.8333),
    ],
    exploration.imputation_comparison: [
        ("gr_liv_area", 1, sqrt(6), 2.0, 1.0, 0, "median"),
        ("overall_qual", 2, 0.0, 3.5, 3.5, 0, "median"),
    ],
    exploration.neighborhood_price_report: [
        ("ash", 1, 13.0, None, 500.0, 1),
        ("Ash", 2, 8.0, 0.0, 500.0, 2),
        ("Birch", 2, 8.0, sqrt(2), 500.0, 3),
    ],
    charts.price_bar_means: [("ash", 13.0, 1), ("Ash", 8.0, 2), ("Birch", 8.0, 3)],
    exploration.group_extremes: [
        ("neighborhood", "ash", 13.0, "Ash", 8.0, "Birch", sqrt(2), 1.625),
        ("bldg_type", "Row", 8.0, "Row", 8.0, "Row", sqrt(13), 1.0),
        ("sale_condition", "Kin", 8.0, "Kin", 8.0, "Kin", sqrt(10.4), 1.0),
    ],
    exploration.strongest_pair: [("sale_price", "gr_liv_area", PEARSON["area, price"])],
    exploration.correlation_gap: [
        make_correlation_diff_row("overall_qual", "sale_price", "quality, price", 1),
        make_correlation_diff_row("gr_liv_area", "sale_price", "area, price", 2),
        make_correlation_diff_row("overall_qual", "gr_liv_area", "quality, area", 3),
    ],
    charts.scatter_points: [
        (1, 7, 1, 1),
        (1, 9, 2, 1),
        (1, 8, 3, 1),
        (1, 13, 4, 1),
        (1, 8, 5, 1),
        (7, 3, 6, 1),
    ],
    # The IQR outlier bounds for 'Row' are 4 and 12.
    charts.box_stats: [
        ("Row", 1, 5, 7, 7.0, 8.0, 9.0, 9, 2),
        ("Villa", 2, 1, 8, 8.0, 8.0, 8.0, 8, 0),
    ],
    evaluation.confusion_matrix: [
        *[("a", 0, 0, 3), ("a", 0, 1, 1), ("a", 1, 0, 1), ("a", 1, 1, 2)],
        *[("b", 0, 0, 3), ("b", 0, 1, 0), ("b", 1, 0, 2), ("b", 1, 1, 0)],
    ],
    evaluation.classification_report: [
        ("a", "0", 3 / 4, 3 / 4, 3 / 4, 4, 5 / 7),
        ("a", "1", 2 / 3, 2 / 3, 2 / 3, 3, 5 / 7),
        ("a", "macro", 17 / 24, 17 / 24, 17 / 24, 7, 5 / 7),
        ("a", "weighted", 5 / 7, 5 / 7, 5 / 7, 7, 5 / 7),
        ("b", "0", 0.6, 1.0, 0.75, 3, 0.6),
        ("b", "1", 0.0, 0.0, 0.0, 2, 0.6),
        ("b", "macro", 0.3, 0.5, 0.375, 5, 0.6),
        ("b", "weighted", 0.36, 0.6, 0.45, 5, 0.6),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_calculated_results(run, job):
    assert_same_rows(run(job).collect(), EXPECTED[job])


def test_box_stats_whiskers_include_prices_at_iqr_bounds(spark, tmp_path):
    homes = [
        make_home(i, None, "Row", 1, 1, price)
        for i, price in enumerate([4, 7, 8, 9, 12])
    ]
    odd_tables.write_table(tmp_path / "homes.parquet", "homes", homes)
    assert_same_rows(
        charts.box_stats(spark, str(tmp_path)).collect(),
        [("Row", 1, 5, 4, 7.0, 8.0, 9.0, 12, 0)],
    )


def test_table_overview_classifies_columns_by_schema_type(run):
    overview = {
        row.column_name: tuple(row)[1:]
        for row in run(cleaning.table_overview).collect()
    }
    assert overview["home_id"] == (1, "bigint", "numeric", "id", 8, 18)
    assert overview["overall_cond"] == (6, "string", "categorical", "feature", 8, 18)
    assert overview["alley"] == (17, "string", "categorical", "dropped", 8, 18)
    assert overview["sale_price"] == (18, "bigint", "numeric", "target", 8, 18)


def test_heatmaps_include_all_cells(run):
    cells = {
        tuple(row)[:3]: row.cell_value for row in run(charts.heatmap_cells).collect()
    }
    assert (
        len(cells) == 3 * 144 + 66
        and ("pearson_lower", "gr_liv_area", "sale_price") not in cells
    )
    assert cells["pearson_lower", "sale_price", "gr_liv_area"] == pytest.approx(
        PEARSON["area, price"]
    )
    assert cells["spearman", "gr_liv_area", "sale_price"] == pytest.approx(
        SPEARMAN["area, price"]
    )
    assert [
        cells[panel, "sale_price", "sale_price"]
        for panel in ("pearson", "spearman", "gap")
    ] == [1, 1, 0]
    assert cells["pearson", "lot_area", "lot_area"] is None


def test_offline_explanation_at_confidence_thresholds(run):
    assert_same_rows(
        run(explanation.offline_explanation).drop("reply_text").collect(),
        [
            (0, 0, 0.2, "Low/Average Value Home", "medium"),
            (1, 0, 0.1999, "Low/Average Value Home", "high"),
            (2, 1, 0.8, "High Value Home", "medium"),
            (3, 7, 0.85, "Low/Average Value Home", "high"),
            (4, 1, 0.85, "High Value Home", "high"),
        ],
    )
