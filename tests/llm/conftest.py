"""Fixtures for the corpus operator tests. All text is synthetic."""

import pytest

from tests.llm.corpus import DOCUMENTS


@pytest.fixture
def documents(frame):
    """Return a factory for ``(doc_id, text)`` DataFrames with extra columns that collide with the operators' internal names."""

    def build_documents(rows):
        colliding_columns = (
            "id",
            "key",
            "row",
            "version",
            "label",
            "count",
            "score",
            "spans",
            "terms",
            "length",
            "kept",
        )
        return frame(DOCUMENTS, rows).selectExpr(
            "*", *(f"'extra' AS {name}" for name in colliding_columns)
        )

    return build_documents
