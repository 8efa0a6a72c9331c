"""Labelled text spans reported by the secret and PII scanners."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    """A range of code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


def find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return the indices of matching texts. Prefiltering in Arrow lets the slower scanners skip most texts."""
    return np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start, then by kind in the order of ``kinds``, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def replace_spans(text: str, replacements: Iterable[tuple[Span, str]]) -> str:
    """Replace each span in ``text``, merging overlapping spans. The spans must be sorted by start."""
    parts, cursor = [], 0
    for span, replacement in replacements:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
