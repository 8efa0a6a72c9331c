"""Tests for row numbering, running totals, top-k selection and skew-aware joins."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lintel.operators import joins, ordering
from tests.support import assert_same_rows, physical_plan, rows


def test_row_positions_are_contiguous_across_range_partitions(spark, many_ranges):
    df = spark.range(500).selectExpr("id", "IF(id % 3 = 0, 0, id * 7 % 101) AS heavy")
    numbered_df = ordering.with_row_position(df, [F.desc("heavy"), "id"])
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 4
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: (-row.heavy, row.id))
    assert [row.row_pos for row in sorted_rows] == list(range(500))


def test_row_position_handles_empty_input(frame):
    assert ordering.with_row_position(frame("id bigint", []), ["id"]).count() == 0


def test_running_totals_accumulate_across_partitions_and_blocks(frame, many_ranges):
    groups = {"big": list(range(1, 150)), None: [5, 6, 7], "single": [9]}
    counts = frame(
        "g string, v int, n bigint",
        [(g, v, n) for g, ns in groups.items() for v, n in enumerate(ns)],
    )
    expected = [
        (g, v, n, running_total - n, sum(ns), next_n)
        for g, ns in groups.items()
        for v, (n, running_total, next_n) in enumerate(
            zip(ns, accumulate(ns), [*ns[1:], None], strict=True)
        )
    ]
    assert_same_rows(
        ordering.running_totals(counts, ["g"], ["v"], ["n"]).collect(), expected
    )


def test_running_totals_avoid_hash_shuffle_and_window(spark, many_ranges):
    counts = spark.range(100).selectExpr(
        "timestamp_micros(id % 2) AS g", "id", "1 AS n"
    )
    totals = ordering.running_totals(counts, ["g"], ["id"], ["n"]).select(
        "id", "n_before", "n_total"
    )
    assert "Exchange hashpartitioning" not in physical_plan(
        totals
    ) and "Window" not in physical_plan(totals)
    assert_same_rows(totals.collect(), [(i, i // 2, 50) for i in range(100)])


def test_positions_and_totals_are_stable_after_shuffle_output_loss(spark, many_ranges):
    counts = spark.range(5000).groupBy(F.expr("hash(id) % 700").alias("v")).count()
    totals = ordering.running_totals(
        ordering.with_row_position(counts, ["v"]), [], ["v"], ["count"]
    )
    expected = rows(totals)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(totals) == expected


def test_duplicate_index_distributes_skewed_rows_across_partitions(
    frame, many_ranges, monkeypatch
):
    monkeypatch.setattr(ordering, "COPIES_PER_CHUNK", 10)
    numbered_df = ordering.with_duplicate_index(
        frame("a int, b string", [(1, None)] * 95 + [(2, "x")] * 10), "copy"
    )
    assert_same_rows(
        numbered_df.collect(),
        [(1, None, i) for i in range(95)] + [(2, "x", i) for i in range(10)],
    )
    assert (
        numbered_df.filter("a = 1").select(F.spark_partition_id()).distinct().count()
        > 2
    )


@pytest.mark.parametrize("top_k_limit", [10_000, 2])
def test_take_rows_assigns_distinct_positions_to_duplicates(
    frame, monkeypatch, top_k_limit
):
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", top_k_limit)
    df = frame("id bigint", [(i // 2,) for i in range(100)])
    assert_same_rows(
        ordering.take_rows(df, ["id"], [0, 1, 11, 100]).collect(),
        [(0, 0), (0, 1), (5, 11)],
    )
    assert ordering.take_rows(df, ["id"], fraction=0.29).count() == 29
    with pytest.raises(ValueError):
        ordering.take_rows(df, ["id"])


def test_top_k_puts_missing_values_last_and_breaks_ties(frame):
    df = frame(
        "id int, x double",
        [(1, 2.0), (2, float("nan")), (3, -5.0), (4, None), (5, 2.0)],
    )

    def get_top_ids(**options):
        return [
            row.id
            for row in ordering.top_k(df, "x", tie_break=["id"], **options)
            .orderBy("place")
            .collect()
        ]

    assert get_top_ids() == [1, 5, 3, 2, 4]
    assert get_top_ids(k=2, ascending=True) == [3, 1]
    assert get_top_ids(k=1, absolute=True) == [3]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, many_ranges, settings, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = spark.range(0, 500).selectExpr("id AS k", "-id AS payload")
    joined_df = joins.salted_join(fact_df, lookup_df, "k", how)
    assert rows(joined_df) == rows(fact_df.join(lookup_df, "k", how))
    key_partitions = joined_df.select(
        "k", F.spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in key_partitions if row.k == 7}) > 3


def test_lookup_join_broadcasts_only_below_size_threshold(frame, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = frame("k int", [(1,), (1,), (2,)])
    lookup_df = frame("k int, text string", [(1, "x" * 1000)])
    assert "SortMergeJoin" not in physical_plan(
        joins.lookup_join(fact_df, lookup_df, "k")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)
    sort_merge_df = joins.lookup_join(fact_df, lookup_df, "k")
    assert "SortMergeJoin" in physical_plan(sort_merge_df)
    assert sort_merge_df.count() == 2
