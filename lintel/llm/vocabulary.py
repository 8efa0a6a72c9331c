"""Document frequencies of the terms in a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.batches import Columns, select_id_and_text, map_slices, find_run_starts
from lintel.llm.words import CASE_FOLD_TABLE, Words

SLICE_BYTES = 2**22

# Extracts the terms from a text column, along with the row index of each term.
TermExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def folded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words in ``texts`` and their row indices, with ASCII punctuation removed and A-Z lowercased."""
    words = Words(texts, CASE_FOLD_TABLE)
    return words.strings(), words.owners()


def document_frequencies(
    docs: DataFrame, extract_terms: TermExtractor = folded_words
) -> DataFrame:
    """Return each ``term`` with ``n_docs``, the number of rows whose text contains it."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        terms, rows = extract_terms(batch["text"])
        encoded = terms.dictionary_encode()
        pairs = np.sort(encoded.indices.to_numpy().astype(np.int64) * len(batch) + rows)
        return {
            "term": encoded.dictionary,
            "n_docs": np.bincount(pairs[find_run_starts(pairs)] // len(batch)),
        }

    counts = map_slices(
        select_id_and_text(docs).select("text"),
        count_batch,
        "term string, n_docs long",
        SLICE_BYTES,
    )
    return counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
