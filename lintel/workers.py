"""Helpers for functions that run in Python workers."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length numeric lists to a matrix with one row per list and NaN for nulls."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


register_pickle_by_value(__name__)
