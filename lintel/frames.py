"""DataFrame helpers shared across the library."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of statistics or model parameters, using Arrow to bypass the Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions. Replaced columns keep their position."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    The optimiser inlines a projected expression into downstream filters, once per reference.
    It does not inline the output of a generator such as ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that reports that ignore nulls still produce their rows for empty input."""
    return df.unionByName(
        df.sparkSession.sql("SELECT 1").select(), allowMissingColumns=True
    )


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Coalesce to at most the shuffle partition count or the default parallelism, whichever is larger.

    Sketches and top-k lists are built per partition and merged by a single task. Coalescing makes
    their number scale with cluster size rather than data volume.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(max(shuffle_partitions, spark.sparkContext.defaultParallelism))
