"""Spark jobs for the housing tables.

Each job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write results also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
