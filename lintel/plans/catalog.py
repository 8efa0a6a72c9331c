"""Catalog of all jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "ingestion",
    "cleaning",
    "exploration",
    "charts",
    "preparation",
    "generation",
    "regression",
    "classification",
    "evaluation",
    "explanation",
    "streams",
    "stages",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first two parameters are ``spark`` and ``data_dir``."""
    modules = [importlib.import_module(f"{__package__}.{name}") for name in JOB_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
