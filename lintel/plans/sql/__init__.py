"""DuckDB reference queries that the tests use to verify job output.

``<job>.sql`` reads views named after the input tables. Common subqueries are in ``shared/``.
A ``{{step}}`` placeholder expands to a shared query or another job's query, as a subquery.

The queries check for NaN with ``isfinite``, because DuckDB 2.0 can miss it with ``isnan`` on Parquet columns.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the SQL for a job or shared query, expanding placeholders recursively."""
    sql_dir = _FOLDER if name in names() else _FOLDER / "shared"
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
