"""Streaming sinks that write to a store using the ``availableNow`` trigger.

Checkpoints are kept in the same store, so rerunning a job resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from lintel.concurrency import map_jobs
from lintel.sources.store import Store

_STREAMING = "spark.sql.streaming"
_CLASSES = "org.apache.spark.sql.execution.streaming"

# Deduplication state grows with the data, so keep it on disk in RocksDB rather than on the executor heap.
ROCKSDB_STATE_CONF = {
    f"{_STREAMING}.stateStore.providerClass": f"{_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, renames are atomic and Hadoop already checksums files. Spark's defaults
# would spawn several shell commands for each checkpoint file there.
_MOUNTED_CHECKPOINT_CONF = {
    f"{_STREAMING}.checkpointFileManagerClass": f"{_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager",
    f"{_STREAMING}.checkpoint.fileChecksum.enabled": "false",
}

# Every micro-batch commits all state partitions, and a low-cardinality aggregate would leave most of them empty.
REPORT_STATE_PARTITIONS = 4

BatchSink = Callable[[DataFrame, int], None]


def run_available_now(
    stream: DataFrame,
    sink: BatchSink | str,
    store: Store,
    name: str,
    default_conf: Mapping[str, str] | None = None,
    state_partitions: int | None = None,
    output_mode: str = "append",
) -> None:
    """Write all available data to ``sink``, either a ``foreachBatch`` function or a Parquet table path.

    ``default_conf`` applies only to keys that are not already set. It modifies the stream's session,
    which is isolated if the stream comes from :func:`~lintel.streaming.feeds.read_feed`.
    """
    conf = stream.sparkSession.conf
    for key, value in {
        **(_MOUNTED_CHECKPOINT_CONF if store.files.scheme == "file" else {}),
        **(default_conf or {}),
    }.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    if state_partitions is not None:
        conf.set("spark.sql.shuffle.partitions", state_partitions)

    writer = stream.writeStream.outputMode(output_mode).trigger(availableNow=True)
    writer = writer.option("checkpointLocation", store.path(f"_progress/{name}"))
    query = (
        writer.start(sink, "parquet")
        if isinstance(sink, str)
        else writer.foreachBatch(sink).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_rows(
    stream: DataFrame,
    store: Store,
    name: str,
    default_conf: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the stream to a Parquet table with exactly-once semantics and return the table."""
    path = store.path(name)
    run_available_now(stream, path, store, name, default_conf)
    return store.spark.read.schema(stream.schema).parquet(path)


def route_rows(
    stream: DataFrame,
    store: Store,
    name: str,
    routes: Mapping[str, Callable[[DataFrame], DataFrame]],
    default_conf: Mapping[str, str] | None = None,
) -> None:
    """Append each micro-batch to multiple tables idempotently. Read them with ``Store.read_appended``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation, even on a replay: stateful operators commit state only when the batch is computed.
            batch_df.count()
            map_jobs(
                store.spark,
                lambda table: store.append(table, routes[table](batch_df), batch_id),
                routes,
            )
        finally:
            batch_df.unpersist()

    run_available_now(stream, write_batch, store, name, default_conf)


def write_aggregate_snapshot(
    aggregate: DataFrame, store: Store, name: str
) -> DataFrame:
    """Snapshot a low-cardinality streaming aggregate after each micro-batch and return the final snapshot."""

    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        store.publish(name, snapshot_df.write.parquet, batch_id)

    run_available_now(
        aggregate,
        write_snapshot,
        store,
        name,
        state_partitions=REPORT_STATE_PARTITIONS,
        output_mode="complete",
    )
    return store.read(name)
