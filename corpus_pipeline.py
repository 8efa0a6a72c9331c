"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All but the last
preserve the input columns, including any besides ``doc_id`` and ``text``.
Every stage returns an empty result for empty input.

Usage: ``spark-submit corpus_pipeline.py DATA OUT``
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lintel.llm.contamination import drop_contaminated
from lintel.llm.jobs import TOXICITY_THRESHOLD, default_tokenizer_path, toxicity_model
from lintel.llm.near_copies import drop_near_duplicates
from lintel.llm.packing import pack_documents
from lintel.llm.privacy import sanitize
from lintel.sources.store import Store
from lintel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the words that reveal it, and recompute ``n_chars`` if present. No rows are dropped."""
    return sanitize(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack the chunks, with their ids, into 2,048-token sequences. Null text counts as empty."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written as Parquet and read by the next."""
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder that gets each stage's result")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("lintel-corpus").getOrCreate(),
        arguments.data,
        arguments.output,
    )
