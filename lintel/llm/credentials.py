"""Detect leaked secrets using known patterns and entropy scoring of values in a credential context.

Regexes alone miss passwords with symbols, and a loose regex would flag every "the token is missing". Values
in a credential context are therefore scored by the estimated number of guesses needed to crack them. The
dictionary is built from the corpus itself, so ordinary words score low in whatever languages it contains.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.frames import create_small_dataframe
from lintel.llm.batches import Columns, select_id_and_text, map_slices
from lintel.llm.guessing import EntropyEstimator, candidate_words
from lintel.llm.spans import (
    SPANS_SCHEMA,
    Span,
    sort_spans,
    replace_spans,
    find_matching_rows,
)
from lintel.llm.vocabulary import document_frequencies, folded_words
from lintel.llm.words import WORD_PATTERN
from lintel.operators.joins import lookup_join
from lintel.sources.scratch import materialize

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "credential")

MAX_WORD_LENGTH = 20
# A value expands to dozens of lookup terms per character, so process about this many characters at a time.
CHUNK_SIZE = 2**12

_WORD = re.compile(WORD_PATTERN)
_ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_AWS_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")

# Names under which credentials are stored or mentioned.
_CREDENTIAL_NAMES = "pass(?:word|wd|phrase|code)|[_.]pass|pwd|secret|token|credentials?|(?:api|access|auth|private|signing)[_ -]?key"
_CONTEXT = re.compile(
    rf"""(?ai)(?:{_CREDENTIAL_NAMES})(?:[_-]\w{{1,24}})?["']?(?:[ \t]*(?:=>|:=|[:=])[ \t]*|[ \t]+is:?[ \t]+)"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']*[^\s"'.,;)]))"""
    r"|\bbearer[ ]+([\w.~+/=-]*[\w=])"
    r"|://[^\s:/@]+:([^\s/@]+)@"
)
# Values that only reference a secret: variables, template placeholders, function calls and lookups.
_VARIABLE_REFERENCE = re.compile(
    r"\$[A-Z_]+$|\$[{(]|\{\{|%\(|<[\w -]+>$|[a-z_]+(\.[a-z_]+)*[(\[][\w.]*\]?$"
)
_PREFILTER_PATTERN = f"(?i:{_CREDENTIAL_NAMES}|bearer )|://[^ /]+@|AKIA|[0-9a-f]{{32}}"


def find_secrets(docs: DataFrame, min_bits: float = 32.0) -> DataFrame:
    """Return each row's ``doc_id``, secret ``spans`` sorted by start, and ``redacted`` text (null if no secrets).

    The span kinds are 'assign' (a credential name with a value of 8 or more characters), 'access' (an access key
    id), 'hex' (32 or more hex digits), and 'credential': a value after a credential name, after "Bearer" or
    in a URL that takes at least ``2 ** min_bits`` guesses. Spans of different kinds may overlap.

    Null and empty texts have no spans. Duplicate input rows produce duplicate output rows.
    """
    texts = select_id_and_text(docs).withColumn("version", F.xxhash64("text"))
    with_ranks = lookup_join(
        texts, materialize(_rank_words_in_candidates(texts)), "version", "left"
    )

    def scan_batch(part: pa.RecordBatch) -> Columns:
        spans = [[]] * len(part)
        redacted = [None] * len(part)
        for row in find_matching_rows(part["text"], _PREFILTER_PATTERN):
            text = part["text"][row].as_py()
            estimator = EntropyEstimator(
                ranks=json.loads(part["ranks"][row].as_py() or "{}")
            )
            if secret_spans := sort_spans(
                [
                    *_find_pattern_secrets(text),
                    *_find_high_entropy_secrets(text, estimator, min_bits),
                ],
                KINDS,
            ):
                spans[row], redacted[row] = secret_spans, replace_spans(
                    text, ((span, "[secret]") for span in secret_spans)
                )
        return {"doc_id": part["doc_id"], "spans": spans, "redacted": redacted}

    return map_slices(
        with_ranks, scan_batch, f"doc_id long, {SPANS_SCHEMA}, redacted string"
    )


def _rank_words_in_candidates(texts: DataFrame) -> DataFrame:
    """Return the corpus ``ranks`` of the words in candidate secrets, as one JSON map per text hash (``version``)."""
    chunks = materialize(
        map_slices(texts, _chunk_candidate_secrets, "version long, text string")
    )
    lookup_terms = map_slices(
        chunks, _extract_lookup_terms, "version long, term string", CHUNK_SIZE
    )
    term_ranks = materialize(
        _rank_terms_by_frequency(texts, lookup_terms.select("term").distinct())
    )
    ranks_json = F.to_json(F.map_from_entries(F.collect_set(F.struct("term", "rank"))))
    return (
        lookup_join(lookup_terms, term_ranks, "term")
        .groupBy("version")
        .agg(ranks_json.alias("ranks"))
    )


def _rank_terms_by_frequency(docs: DataFrame, lookup_terms: DataFrame) -> DataFrame:
    """Return each lookup ``term`` found in the corpus, with its document frequency ``rank`` among all words.

    Words with equal frequency could be guessed in any order, so ties share their middle rank.
    """
    doc_freqs = document_frequencies(docs, _extract_non_secret_words).filter(
        F.length("term").between(2, MAX_WORD_LENGTH)
    )
    flagged = doc_freqs.join(
        lookup_terms.withColumn("wanted", F.lit(True)), "term", "left"
    )
    term_counts = materialize(
        flagged.select(F.when(F.col("wanted"), F.col("term")).alias("term"), "n_docs")
    )

    # Safe to collect: the number of distinct frequencies grows at most with the square root of the corpus size.
    ranks, n_more_frequent = [], 0
    for n_docs, n_words in sorted(
        term_counts.groupBy("n_docs").count().collect(), reverse=True
    ):
        ranks.append((n_docs, n_more_frequent + (n_words + 1) // 2))
        n_more_frequent += n_words
    rank_lookup = F.broadcast(
        create_small_dataframe(docs.sparkSession, ranks, "n_docs long, rank long")
    )
    return (
        term_counts.filter("term IS NOT NULL")
        .join(rank_lookup, "n_docs")
        .select("term", "rank")
    )


def _extract_non_secret_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words in the texts, excluding candidate secrets, and the source row index of each word."""
    candidate_rows = find_matching_rows(texts, _PREFILTER_PATTERN)
    clean_rows = np.delete(np.arange(len(texts)), candidate_rows)
    stripped = pa.array(
        [
            _strip_candidate_secrets(text)
            for text in texts.take(candidate_rows).to_pylist()
        ],
        texts.type,
    )
    words, rows = folded_words(pa.concat_arrays([texts.take(clean_rows), stripped]))
    return words, np.concatenate([clean_rows, candidate_rows])[rows]


def _strip_candidate_secrets(text: str) -> str:
    """Remove candidate secrets and all other occurrences of their words, to keep secrets out of the dictionary."""
    spans = [Span("assign", *match.span(2)) for match in _ASSIGNMENT.finditer(text)]
    spans += [
        span for span in _find_pattern_secrets(text) if span.kind != "assign"
    ] + list(_values(text))
    if not spans:
        return text
    lowercased = text.encode().lower().decode()
    secret_words = {
        word
        for _, start, end in spans
        for word in _WORD.findall(lowercased, start, end)
    }
    stripped = replace_spans(
        lowercased, ((span, " ") for span in sort_spans(spans, KINDS))
    )
    return " ".join(
        word for word in _WORD.findall(stripped) if word not in secret_words
    )


def _chunk_candidate_secrets(part: pa.RecordBatch) -> Columns:
    """Split candidate secrets into chunks that overlap, so every word is fully contained in some chunk."""
    rows, chunks = [], []
    for row in find_matching_rows(part["text"], _PREFILTER_PATTERN):
        text = part["text"][row].as_py()
        for _, start, end in _values(text):
            for chunk_start in range(start, end, CHUNK_SIZE):
                rows.append(row)
                chunks.append(
                    text[
                        chunk_start : min(
                            chunk_start + CHUNK_SIZE + MAX_WORD_LENGTH, end
                        )
                    ]
                )
    return {"version": part["version"].to_numpy()[rows], "text": chunks}


def _extract_lookup_terms(part: pa.RecordBatch) -> Columns:
    terms = [
        list(filter(_WORD.fullmatch, candidate_words(chunk, MAX_WORD_LENGTH)))
        for chunk in part["text"].to_pylist()
    ]
    versions = np.repeat(part["version"].to_numpy(), list(map(len, terms)))
    return {
        "version": versions,
        "term": [term for chunk_terms in terms for term in chunk_terms],
    }


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    yield from (
        Span("assign", *match.span())
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= 8
    )
    yield from (
        Span("access", *match.span()) for match in _AWS_ACCESS_KEY.finditer(text)
    )
    yield from (Span("hex", *match.span()) for match in _HEX.finditer(text))


def _values(text: str) -> Iterator[Span]:
    for match in _CONTEXT.finditer(text):
        if not _VARIABLE_REFERENCE.match(match[match.lastindex]):
            yield Span("credential", *match.span(match.lastindex))


def _find_high_entropy_secrets(
    text: str, estimator: EntropyEstimator, min_bits: float
) -> Iterator[Span]:
    return (
        span
        for span in _values(text)
        if estimator.is_hard(text[span.start : span.end], min_bits)
    )
