"""Parquet streaming sources and stream deduplication."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from lintel.functions.missing import is_floating, without_nan
from lintel.functions.sql import quote
from lintel.sources.store import Store
from lintel.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_BATCHES = 3
MAX_BATCH_BYTES = 256 * 2**30

_FINGERPRINT = "_fingerprint"


def read_feed(
    store: Store, name: str, path: str, schema: str, batches: int = MIN_BATCHES
) -> DataFrame:
    """Stream the Parquet table at ``path`` in micro-batches of bounded size.

    A directory is read in place, and files that arrive later are picked up by the next run. A single
    file cannot span micro-batches, so it is first split into several files, staged in the store as ``name``.
    The stream uses its own SparkSession to isolate its configuration from other jobs.
    """
    spark = _clone_session(store.spark)
    if not store.files.is_folder(path):
        if not store.has(name):
            source_df = spark.read.schema(schema).parquet(path)
            rows_per_file = max(1, math.ceil(source_df.count() / batches))
            store.publish(
                name, source_df.write.option("maxRecordsPerFile", rows_per_file).parquet
            )
        path = store.current(name)
    batch_bytes = max(
        1, min(MAX_BATCH_BYTES, math.ceil(store.files.size(path) / batches))
    )
    # Raise maxFileAge: by default, Spark ignores new files modified more than a week before the latest one.
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``columns``, keeping the first row regardless of how late duplicates arrive.

    There is no watermark, so the state grows by one SHA-256 fingerprint per distinct key. Spark's
    streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle; otherwise all duplicates of a hot key would go to one task and cause skew.
    """
    schema = stream.schema
    key_fields_sql = ", ".join(
        f"{_canonical_value_expr(schema[name])} AS c{i}"
        for i, name in enumerate(columns)
    )
    hashed = stream.withColumn(
        _FINGERPRINT, F.expr(f"unhex(sha2(to_json(struct({key_fields_sql})), 256))")
    )
    return (
        hashed.mapInArrow(_deduplicate_within_batches, hashed.schema)
        .dropDuplicates([_FINGERPRINT])
        .drop(_FINGERPRINT)
    )


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _canonical_value_expr(field: StructField) -> str:
    """Build SQL that canonicalises a column so two values produce the same JSON if and only if they are equal."""
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({quote(field.name)})"
    return (
        f"{without_nan(field)} + 0D"
        if is_floating(field)
        else f"string({quote(field.name)})"
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch[_FINGERPRINT]
        yield batch.take(pc.index_in(fingerprints.unique(), value_set=fingerprints))
