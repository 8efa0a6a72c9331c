"""Tests for prompts, PII filtering, endpoints and response validation.

All prompts, contact details, keys and responses are synthetic. No test opens a network connection.
"""

import io
import json
import re

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from lintel.plans import explanation
from tests.support import expected_frame

REQUESTS = "request_id bigint, system_prompt string, user_prompt string"
PII_BOUNDARY_TEXTS = st.lists(
    st.sampled_from(["555", "1234", "٣٣٣", *"7-. \n\xa0_aé²@+("]), max_size=9
).map("".join)


def make_echo_endpoint(requests_df):
    """Mock an endpoint that echoes the prompt and temperature, and fails if the prompt contains ``@``."""
    prompt = F.when(
        F.col("user_prompt").contains("@"), F.raise_error("leaked")
    ).otherwise(F.col("user_prompt"))
    content = F.concat_ws(" at ", prompt, "temperature").alias("content")
    body = F.to_json(
        F.struct(F.array(F.struct(F.struct(content).alias("message"))).alias("choices"))
    )
    return requests_df.withColumns({"http_status": F.lit(200), "body_text": body})


def test_live_job_falls_back_to_offline_without_api_key(spark, odd_dir, monkeypatch):
    monkeypatch.delenv("LLM_API_KEY", raising=False)
    blocked = expected_frame(odd_dir, "pii_gate").set_index("request_id").blocked
    offline_replies = (
        expected_frame(odd_dir, "offline_explanation")
        .set_index("request_id")
        .reply_text
    )
    expected = {
        i: ("blocked", None) if blocked[i] else ("offline", offline_replies[i])
        for i in blocked.index
    }
    replies = explanation.complete_prompts_live(spark, odd_dir).collect()
    assert {row.request_id: (row.source, row.reply_text) for row in replies} == expected
