"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lintel.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    If neither is set, a local session gets a temporary directory that is deleted on exit. A cluster
    session raises an error instead, because executors cannot access a driver-local directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lintel-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/lintel/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted on application exit."""
    scratch_dir = new_unique_path(spark, "scratch")
    FileSystem(spark, scratch_dir).create_temporary(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back. Use when later passes benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning. Use when later passes read all columns."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
