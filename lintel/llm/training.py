"""Shared helpers for document classifiers: bounded sampling of labelled texts and the sigmoid function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.batches import select_id_and_text
from lintel.llm.selection import top_k_rows


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows deterministically by hashing the key columns."""
    return top_k_rows(df, F.xxhash64(*key_cols), max_rows, *key_cols)


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a bounded sample of ``(doc_id, label)``, dropping labels other than 0 and 1. Conflicts resolve to 1."""
    typed = labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
    deduped = (
        typed.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return bounded_sample(deduped, max_rows, "doc_id")


def join_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Inner join a bounded sample to ``docs`` to add ``text``, returning one row per distinct sample row."""
    joined = select_id_and_text(docs).join(F.broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
