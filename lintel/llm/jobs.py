"""Predefined jobs that apply one operator to a full table in a data directory and report the results.

Reports contain counts and hashes instead of full text, so runs are cheap to compare. Call the operators
directly to get the texts, spans and token ids.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm.contamination import find_contamination
from lintel.llm.credentials import PATTERN_KINDS, find_secrets
from lintel.llm.extraction import extract_main_text
from lintel.llm.identifiers import IDENTIFIER_KINDS
from lintel.llm.near_copies import near_duplicate_classes
from lintel.llm.near_vectors import find_near_duplicate_vectors
from lintel.llm.packing import pack_documents
from lintel.llm.privacy import find_personal_data
from lintel.llm.quality import flag_by_quantile, fit_quality
from lintel.llm.repeats import remove_repeated_passages
from lintel.llm.toxicity import ToxicityModel, fit_toxicity
from lintel.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 2,048-token training sequence."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        default_tokenizer_path(),
        with_ids=False,
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 10-gram with a benchmark item, and summarize the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag one document per cluster to keep."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity of at least 0.93 and flag one per cluster to keep."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, holding out one third."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_in_fold(1, of=3))
        .selectExpr("doc_id", "toxic AS label")
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those whose labels were held out from training."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a fifth of the labels held out.

    ``kept`` is false for the lowest-ranked documents, in the same proportion as the low-quality training labels.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_in_fold(0, of=5))
        .selectExpr("doc_id", "quality AS label")
    )
    model = fit_quality(docs, labels)
    ranked = flag_by_quantile(model.score(docs), model.poor_share)
    held_out = _in_fold(0, of=5).alias("held_out")
    return ranked.select(
        "doc_id",
        held_out,
        "score",
        _predicted_label(QUALITY_THRESHOLD),
        "strength",
        "kept",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, tokens and keys in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir, "documents")), PATTERN_KINDS
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of PII, and of words that reveal it, in each document."""
    return _build_span_report(
        find_personal_data(read_table(spark, data_dir, "documents")), IDENTIFIER_KINDS
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-document counts and a hash of the spans in ``kinds``, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    return spans_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold``, using a CRC32 of its id so other tools can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
