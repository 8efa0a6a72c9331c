"""Structured Streaming versions of the batch jobs.

Each job processes all available input and returns the stored result. Rerunning with the same
``output_dir`` processes only new data. Rows are never dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.concurrency import run_jobs
from lintel.explain.completion import check_replies, complete_prompts
from lintel.explain.endpoints import Endpoint, RecordedEndpoint, first_answers
from lintel.explain.prompts import REPLY_FIELDS
from lintel.explain.validation import validate_json
from lintel.frames import create_small_dataframe
from lintel.functions.dates import to_utc_date
from lintel.functions.missing import is_floating
from lintel.functions.sql import named, percent
from lintel.models.base import classify
from lintel.models.storage import load_model, save_model
from lintel.operators import cleaning, metrics
from lintel.operators.columns import nan_to_null
from lintel.operators.quantiles import OrderStatistics
from lintel.plans import housing
from lintel.plans.classification import LOGISTIC_MODELS
from lintel.plans.housing import DELIVERY_COLUMNS, KEY, NUMBERS_AS_TEXT
from lintel.sources.scratch import materialize
from lintel.sources.store import Store
from lintel.sources.tables import read_table, table_path
from lintel.streaming.feeds import deduplicate_stream, read_feed
from lintel.streaming.sinks import (
    ROCKSDB_STATE_CONF,
    append_rows,
    run_available_now,
    write_aggregate_snapshot,
    route_rows,
)
from lintel.streaming.upsert import UpsertTable


def stream_clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the listing stream and impute missing values with medians from the homes table.

    The fill values are persisted on the first run, so imputation is consistent across runs.
    """
    store = Store(spark, output_dir)
    (fill_values_df, _), listings = run_jobs(
        spark,
        lambda: store.load_or_build(
            "listing_fill_values", lambda: _compute_fill_values(spark, data_dir)
        ),
        lambda: _read_table_stream(store, data_dir, "listing_feed"),
    )
    fill_values = dict(fill_values_df.collect())
    coercion_defaults = {name: fill_values.pop(name) for name in NUMBERS_AS_TEXT}
    imputed = cleaning.fill_missing(listings.drop(*DELIVERY_COLUMNS), fill_values)
    cleaned = cleaning.coerce_numeric(
        deduplicate_stream(imputed, imputed.columns),
        NUMBERS_AS_TEXT,
        coercion_defaults,
        as_int=True,
    )
    return append_rows(cleaned, store, "cleaned_listings", ROCKSDB_STATE_CONF)


def stream_merge_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the listing stream into the raw homes; a late-arriving record never overwrites a newer one."""
    store = Store(spark, output_dir)
    homes = housing.unique_homes(spark, data_dir)
    initial_df = homes.selectExpr(
        "*", "timestamp(NULL) AS recorded_at", "bigint(NULL) AS delivery_id"
    )
    table = UpsertTable(
        store, "current_homes", KEY, newest_by=("recorded_at", "delivery_id")
    )
    _, listings = run_jobs(
        spark,
        lambda: table.create(initial_df),
        lambda: _read_table_stream(store, data_dir, "listing_feed"),
    )
    run_available_now(
        nan_to_null(listings.select(*initial_df.columns)),
        table.merge,
        store,
        table.name,
    )
    return table.read()


def stream_null_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily null rates in the listing stream and flag columns above the 20% threshold."""
    store = Store(spark, output_dir)
    listings = _read_table_stream(store, data_dir, "listing_feed").withColumn(
        "recorded_day", to_utc_date("recorded_at")
    )
    report = cleaning.count_missing(
        listings.drop(*DELIVERY_COLUMNS, "recorded_at", KEY), by=["recorded_day"]
    )
    return write_aggregate_snapshot(report.drop("ordinal"), store, "daily_gaps")


def stream_score_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify incoming listings as high-value or not with a logistic model that is trained once and saved."""
    store = Store(spark, output_dir)

    def ensure_model() -> None:
        if not store.has("logistic_model"):
            task = housing.build_high_value_task(
                housing.clean(spark, data_dir).rows, hold_out=False
            )
            save_model(task.fit(LOGISTIC_MODELS["baseline"]), store, "logistic_model")

    _, listings = run_jobs(
        spark, ensure_model, lambda: _read_table_stream(store, data_dir, "listing_feed")
    )
    scored = classify(
        load_model(store, "logistic_model"), housing.coerce_listing_types(listings)
    )
    return append_rows(
        scored.select("delivery_id", KEY, "probability", "predicted_class"),
        store,
        "listing_scores",
    )


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's daily confusion matrix, accuracy, precision, recall and F1 as outcomes are logged."""
    store = Store(spark, output_dir)
    score_log = (
        _read_table_stream(store, data_dir, "score_log")
        .filter("outcome IN (0, 1)")
        .withColumn("scored_day", to_utc_date("scored_at"))
    )
    scores = metrics.unpivot_model_scores(
        score_log, housing.LOGGED_PROBABILITIES, "scored_day", "outcome"
    ).filter("score IS NOT NULL")
    daily_metrics = metrics.binary_metrics(
        scores, "outcome", "score", ["model", "scored_day"]
    )
    return write_aggregate_snapshot(daily_metrics, store, "daily_metrics")


def stream_explain_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Screen incoming requests, call the endpoint and store one validated explanation per request.

    The default ``endpoint`` replays recorded responses, deduplicated up front to the first one per request.
    """
    store = Store(spark, output_dir)
    if endpoint is None:
        responses = read_table(spark, data_dir, "endpoint_responses").filter(
            "temperature = 0"
        )
        endpoint = RecordedEndpoint(materialize(first_answers(responses)))

    def explain_batch(batch_df: DataFrame) -> DataFrame:
        validated = check_replies(complete_prompts(batch_df, endpoint))
        return validated.select("request_id", "source", "status", *REPLY_FIELDS)

    table_name = "request_explanations"
    requests = _read_table_stream(store, data_dir, "explain_requests").select(
        "request_id", "system_prompt", "user_prompt"
    )
    run_available_now(
        requests,
        lambda batch_df, batch_id: store.append(
            table_name, explain_batch(batch_df), batch_id
        ),
        store,
        table_name,
    )
    explanations = store.read_appended(table_name)
    return explanations.select(
        "request_id", "source", "status", "prediction_label", "confidence_level"
    )


def stream_validate_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming replies, quarantine invalid ones and report the daily percentage of each status.

    Valid replies go to ``valid_replies`` with their parsed fields, and invalid ones to ``faulty_replies`` with
    their raw text. Each batch also appends its counts to ``reply_counts``, so the report never rescans replies.
    """
    store = Store(spark, output_dir)
    validated = validate_json(
        deduplicate_stream(
            _read_table_stream(store, data_dir, "reply_archive"), ["reply_id"]
        )
    )
    routes = {
        "valid_replies": lambda batch_df: batch_df.filter("status = 'pass'").drop(
            "reply_text"
        ),
        "faulty_replies": lambda batch_df: batch_df.filter("status != 'pass'").drop(
            *REPLY_FIELDS
        ),
        "reply_counts": lambda batch_df: batch_df.groupBy(
            to_utc_date("replied_at").alias("replied_day"), "status"
        ).count(),
    }
    route_rows(validated, store, "checked_replies", routes, ROCKSDB_STATE_CONF)
    counts = (
        store.read_appended("reply_counts")
        .groupBy("replied_day", "status")
        .agg(*named(n_replies="sum(count)"))
    )
    return counts.select(
        "*",
        *named(
            day_pct=percent(
                "n_replies", "sum(n_replies) OVER (PARTITION BY replied_day)"
            )
        ),
    )


def _read_table_stream(store: Store, data_dir: str, table: str) -> DataFrame:
    return read_feed(
        store,
        f"{table}_files",
        table_path(data_dir, table),
        housing.FEED_SCHEMAS[table],
    )


def _compute_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medians of the double columns over all raw homes, and of parseable condition ratings over distinct homes."""
    homes = read_table(spark, data_dir, "homes")
    double_columns = [field.name for field in homes.schema if is_floating(field)]
    ratings = cleaning.parse_numbers(
        homes.select(KEY, *NUMBERS_AS_TEXT).distinct(), NUMBERS_AS_TEXT
    ).drop(KEY)
    double_medians, rating_medians = run_jobs(
        spark,
        lambda: OrderStatistics.of(homes, double_columns).medians(),
        lambda: OrderStatistics.of(materialize(ratings), NUMBERS_AS_TEXT).medians(),
    )
    return create_small_dataframe(
        spark,
        (double_medians | rating_medians).items(),
        "column_name string, fill_value double",
    )
