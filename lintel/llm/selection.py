"""Row selection: filter documents by an operator's results, deduplicate by id, or take the top k rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.operators.joins import is_broadcastable
from lintel.operators.quantiles import OrderStatistics
from lintel.sources.scratch import materialize


def resolve_doc_id() -> Column:
    """Return ``doc_id``, falling back to a hash of the text, offset above the usual id range, when it is null."""
    surrogate_id = (
        F.shiftrightunsigned(F.xxhash64(F.col("text").cast("string")), 2) + 2**62
    )
    return F.coalesce(F.col("doc_id").cast("long"), surrogate_id)


def select_with_resolved_id(docs: DataFrame) -> DataFrame:
    """Select texts keyed by :func:`resolve_doc_id`, so results for rows with a null id can be joined back."""
    return docs.select(resolve_doc_id().alias("doc_id"), "text")


def semi_join_docs(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose :func:`resolve_doc_id` matches a ``doc_id`` in ``results``."""
    return _join_on_doc_id(docs, results, "left_semi")


def anti_join_docs(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose :func:`resolve_doc_id` matches no ``doc_id`` in ``results``."""
    return _join_on_doc_id(docs, results, "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on :func:`resolve_doc_id`, keeping the row whose text sorts first."""
    first_row = F.min_by(
        F.struct("*"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    )
    return (
        docs.groupBy(resolve_doc_id().alias("id"))
        .agg(first_row.alias("row"))
        .select("row.*")
    )


def top_k_rows(df: DataFrame, score: Column, k: int, *tie_breakers: str) -> DataFrame:
    """Return the top ``k`` rows by ``score`` (a double or bigint), in descending order.

    Spark's built-in top-k gathers ``k`` rows from every partition on one node. Filtering by a score threshold
    first reduces that to about ``k`` rows in total, plus ties.
    """
    scored = materialize(df.withColumn("merit", score))
    order_stats = OrderStatistics(scored.select("merit"))
    if (n_excess := order_stats.count("merit") - k) > 0:
        scored = scored.filter(
            F.col("merit")
            >= order_stats.values_at({"merit": [n_excess - 1]})["merit"][n_excess - 1]
        )
    return scored.orderBy(F.desc("merit"), *tie_breakers).limit(k).drop("merit")


def _join_on_doc_id(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Use a broadcast join to avoid shuffling the texts if the ids are small enough, otherwise a sort-merge join."""
    temp_key = "_" * max(map(len, docs.columns)) + "id"
    ids = materialize(results.select(F.col("doc_id").alias(temp_key)))
    return docs.join(
        ids.hint("broadcast" if is_broadcastable(ids) else "merge"),
        resolve_doc_id() == F.col(temp_key),
        how,
    )
