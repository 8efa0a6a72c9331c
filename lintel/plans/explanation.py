"""Jobs that explain predictions with an LLM, from prompt construction to response validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.explain import completion, offline, prompts
from lintel.explain.endpoints import (
    CONCURRENCY,
    Endpoint,
    HttpEndpoint,
    RecordedEndpoint,
    answer_text,
    first_answers,
)
from lintel.explain.validation import validate_json
from lintel.functions.sql import named, percent
from lintel.models.storage import load_model, save_model
from lintel.operators.joins import salted_join
from lintel.plans.classification import VALUE_MODEL, load_best_forest_params
from lintel.plans.housing import (
    KEY,
    clean,
    get_input_columns,
    unique_homes,
    build_high_value_task,
)
from lintel.sources.store import Store
from lintel.sources.tables import read_table


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Explain the saved classifier's prediction for every home at two temperatures and write the results.

    Uses the tuned model in ``output_dir``; if there is none, a random forest is trained and saved
    first. Without an ``endpoint``, offline template responses are used.
    """
    store = Store(spark, output_dir)
    homes = clean(spark, data_dir).rows
    if not store.has(VALUE_MODEL):
        save_model(
            build_high_value_task(homes).fit(load_best_forest_params(store)),
            store,
            VALUE_MODEL,
        )
    model = load_model(store, VALUE_MODEL)
    explanations = completion.explain_predictions(
        model, homes, KEY, endpoint, get_input_columns(homes), store=store
    )
    return store.write("explanations", explanations).select(
        KEY,
        "probability",
        "predicted_class",
        "status",
        "prediction_label",
        "confidence_level",
        "reply_t0",
        "reply_t7",
    )


def pii_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prompts that contain PII (an email address or phone number) and must not be sent to an LLM."""
    return prompts.pii_gate(_read_requests(spark, data_dir)).select(
        "request_id", "has_email", "has_phone", "blocked"
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the system and user prompts that request an explanation of each logged prediction from model ``a``."""
    scores = (
        read_table(spark, data_dir, "score_log")
        .filter("prob_a BETWEEN 0 AND 1")
        .select("score_id", KEY, "prob_a")
    )
    feature_columns = get_input_columns(read_table(spark, data_dir, "homes"))
    scored = salted_join(scores, unique_homes(spark, data_dir, *feature_columns), KEY)
    return prompts.build_prompts(scored, feature_columns, "prob_a").select(
        "score_id",
        KEY,
        "features_json",
        "prediction_lines",
        "user_prompt",
        "system_prompt",
    )


def offline_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a response from the class and probability in each prompt, without calling an LLM."""
    return offline.offline_explanation(_read_requests(spark, data_dir)).drop(
        "system_prompt", "user_prompt"
    )


def complete_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    endpoint: Endpoint | None = None,
) -> DataFrame:
    """Fetch and store one response per prompt, blocking PII and using a fallback when a call fails.

    ``endpoint`` defaults to replaying recorded responses. Prompts with a stored response are not resent.
    """
    endpoint = endpoint or _recorded_endpoint(spark, data_dir)
    return _fetch_and_store_replies(
        Store(spark, output_dir), data_dir, "replies", endpoint
    )


def complete_prompts_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    concurrency: int = CONCURRENCY,
) -> DataFrame:
    """Send every unblocked prompt to the LLM endpoint configured in the environment and store the responses.

    If ``LLM_API_KEY`` is unset, nothing is sent and template responses with source 'offline' are used.
    These are stored separately so that a later run with an API key still requests live responses.
    """
    endpoint = HttpEndpoint.from_environment(concurrency=concurrency)
    table_name = "live_replies" if endpoint else "offline_replies"
    return _fetch_and_store_replies(
        Store(spark, output_dir), data_dir, table_name, endpoint
    )


def validate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each archived response is a single JSON object with the five required string fields."""
    responses = (
        read_table(spark, data_dir, "reply_archive")
        .select("reply_id", "reply_text")
        .distinct()
    )
    return validate_json(responses).drop("reply_text")


def temperature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recorded responses to each prompt at temperatures 0 and 0.7."""
    responses = first_answers(read_table(spark, data_dir, "endpoint_responses"))
    return completion.compare_temperatures(
        responses.withColumn("reply_text", answer_text()), "request_id"
    )


def explanation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the PII check, completion and validation for each prompt at both temperatures, and count calls by outcome."""
    endpoint = _recorded_endpoint(spark, data_dir)
    responses = completion.complete_prompts(
        _read_requests(spark, data_dir), endpoint, completion.TEMPERATURES
    )
    validated = completion.check_replies(responses)
    outcomes = validated.groupBy("temperature", "source", "status").agg(
        *named(n_calls="count(*)")
    )
    return outcomes.select(
        "*",
        *named(
            call_pct=percent("n_calls", "sum(n_calls) OVER (PARTITION BY temperature)")
        ),
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "explain_requests").select(
        "request_id", "system_prompt", "user_prompt"
    )


def _fetch_and_store_replies(
    store: Store, data_dir: str, table_name: str, endpoint: Endpoint | None
) -> DataFrame:
    requests = _read_requests(store.spark, data_dir)
    return completion.store_replies(
        requests, "request_id", store, table_name, endpoint
    ).drop("temperature")


def _recorded_endpoint(spark: SparkSession, data_dir: str) -> RecordedEndpoint:
    return RecordedEndpoint(
        first_answers(read_table(spark, data_dir, "endpoint_responses"))
    )
