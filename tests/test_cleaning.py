"""Tests for imputation, deduplication, type coercion and categorical encoding."""

from lintel.operators import cleaning, columns, encoding
from lintel.plans import cleaning as cleaning_jobs
from tests.support import assert_same_rows, expected_frame, rows

NAN = float("nan")


def test_imputes_column_with_exactly_20_percent_nulls(frame):
    df = frame(
        "id int, fifth bigint, sparse double, text string",
        [
            (1, 1, 1.0, "nan"),
            (2, 2, NAN, ""),
            (3, 3, None, "x"),
            (4, 10, 4.0, "y"),
            (5, None, 5.0, "z"),
        ],
    )
    assert cleaning.null_policy(df) == {
        "id": "complete",
        "fifth": "low",
        "sparse": "high",
        "text": "complete",
    }
    imputed_df = cleaning.impute_median(df)
    assert [row[1:3] for row in sorted(imputed_df.collect())] == [
        (1, 1),
        (2, None),
        (3, None),
        (10, 4),
        (2.5, 5),
    ]
    assert rows(cleaning.impute_median(imputed_df)) == rows(imputed_df)


def test_imputes_numeric_columns_before_deduplication_and_coerced_columns_after(frame):
    duplicates = [(1, 0.0, "1")] * 5
    df = frame(
        "id int, `a.b` double, `c d` string",
        [*duplicates, (2, 8.0, "5"), (3, 9.0, "8.9"), (4, None, "junk")],
    )
    cleaned = cleaning.clean_table(df, coerce=["c d"])
    assert sorted(map(tuple, cleaned.rows.collect())) == [
        (1, 0.0, 1),
        (2, 8.0, 5),
        (3, 9.0, 8),
        (4, 0.0, 5),
    ]
    assert_same_rows(
        cleaned.report().collect(),
        [("id", None, 8, 4), ("a.b", 0.0, 8, 4), ("c d", 5.0, 8, 4)],
    )


def test_removes_duplicates_created_by_imputation(frame):
    df = frame("x double", [(1.0,), (2.0,), (2.0,), (3.0,), (None,)])
    assert rows(cleaning.clean_table(df).rows) == [(1.0,), (2.0,), (3.0,)]


def test_deduplication_treats_nan_and_null_as_equal(frame):
    df = frame(
        "x double, t string", [(NAN, "a"), (None, "a"), (None, "A"), (None, "a ")]
    )
    assert tuple(cleaning.duplicate_report(df).first()) == (4, 1, 3)
    deduplicated_df = cleaning.drop_duplicates(df)
    assert rows(cleaning.drop_duplicates(deduplicated_df)) == rows(deduplicated_df)
    assert cleaning.null_drift(deduplicated_df, deduplicated_df).count() == 0


def test_coerce_numeric_returns_nulls_when_no_value_parses(frame):
    df = frame("t string", [("5d",), ("nan",), (None,)])
    assert (
        rows(cleaning.coerce_numeric(df, ["t"], fill="median", as_int=True))
        == [(None,)] * 3
    )


def test_selects_columns_by_type_and_exact_name(frame):
    df = frame("id int, price decimal(9, 2), name string, day date", [])
    assert columns.select_by_type(df, "numeric", exclude=["id"]).columns == ["price"]
    assert columns.select_by_type(df, "categorical").columns == ["name"]
    assert columns.drop_columns(df, ["id", "unknown"]).columns == [
        "price",
        "name",
        "day",
    ]


def test_one_hot_encodes_null_unseen_and_reference_categories_as_zeros(frame):
    fitted = encoding.fit_indicators(
        frame("c string", [("b",), ("B",), ("b.",), (None,)]), ["c"]
    )
    encoded = encoding.one_hot(
        frame("c string, id int", [("B", 1), (None, 2), ("new", 3), ("b.", 4)]),
        ["c"],
        fitted,
    )
    assert encoded.columns == ["id", "c_1_b", "c_2_b"]
    assert rows(encoded) == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, 1)]


def test_encodes_every_category_of_high_cardinality_column(spark, many_ranges):
    df = spark.range(2500).selectExpr("id", "format_string('%05d', id) AS c")
    assert [indicator.code for indicator in encoding.fit_indicators(df, ["c"])] == list(
        range(1, 2500)
    )
    encoded, _ = encoding.encode_categories(df, ["c"])
    assert encoded.filter("id = c").count() == 2500


def test_category_codes_use_two_bytes_at_127_categories(spark):
    df = spark.range(127).selectExpr(
        "format_string('%03d', id) AS wide", "format_string('%03d', id % 126) AS narrow"
    )
    sizes = {
        row.column_name: row.encoded_bytes
        for row in encoding.column_footprint(df, df.columns).collect()
    }
    assert sizes == {"wide": 127 * 3 + 127 * 2, "narrow": 126 * 3 + 127}


def test_value_equal_to_median_is_labelled_zero(frame):
    labelled = encoding.label_above_median(
        frame("x double", [(1.0,), (2.0,), (3.0,), (None,)]), "x"
    )
    assert {row.x: row.label for row in labelled.collect()} == {
        1.0: 0,
        2.0: 0,
        3.0: 1,
        None: None,
    }


def test_clean_homes_rerun_overwrites_csv_and_report(spark, sample_dir, odd_dir, store):
    cleaning_jobs.clean_homes(spark, sample_dir, store.root)
    assert cleaning_jobs.clean_homes(spark, odd_dir, store.root).count() == 120
    homes = expected_frame(odd_dir, "tidy_homes")
    report = {row.column_name: row for row in store.read("cleaning_report").collect()}
    assert (report["lot_area"].rows_before, report["lot_area"].rows_after) == (
        len(homes),
        120,
    )
    assert report["lot_area"].fill_value == homes.lot_area.median()
    assert report["garage_cars"].fill_value is None


def test_impute_median_bins_only_imputed_columns(frame, monkeypatch):
    values = [1.0, 2.0, float("nan"), 4.0, 9.0]
    df = frame(
        "id bigint, gapped double, sparse double",
        [(i, value, None) for i, value in enumerate(values)],
    )
    binned, real_of = [], cleaning.OrderStatistics.of
    monkeypatch.setattr(
        cleaning.OrderStatistics,
        "of",
        lambda df, cols: binned.extend(cols) or real_of(df, cols),
    )
    assert rows(cleaning.impute_median(df).filter("id = 2")) == [(2, 3.0, None)]
    assert binned == ["gapped"]
