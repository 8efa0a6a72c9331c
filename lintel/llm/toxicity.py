"""Toxicity classifier with bias mitigation for identity terms.

The model is a sparse logistic regression on words and word stems. In labelled data, the names of frequently
targeted groups are spuriously correlated with toxicity. Counterfactual logit pairing (Garg et al., 2019)
mitigates this: each labelled sentence containing an identity term is rewritten with the other terms in the
same category, and the squared change in logit is added to the loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.batches import (
    Columns,
    lengths_to_offsets,
    select_id_and_text,
    list_column,
    map_slices,
    find_run_starts,
)
from lintel.llm.selection import select_with_resolved_id, anti_join_docs, top_k_rows
from lintel.llm.training import sample_labels, sigmoid, join_sample_texts
from lintel.llm.words import CASE_FOLD_TABLE, Words, lookup_sorted_hashes
from lintel.sources.scratch import materialize

# Identity terms by category. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("female", "male", "nonbinary", "trans"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "migrants", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

# Prefix lengths in bytes. Each word yields itself and these prefixes as terms, which covers its inflections.
STEM_BYTES = (4, 5, 6, 7, 8)
# A term reaches half its full weight at about one occurrence per this many words.
HALF_WEIGHT_WORDS = 100
# Toxic examples are upweighted because they are rare and a false negative costs more than a false positive.
TOXIC_CLASS_WEIGHT = 3.0

_ROW_MASK = np.uint64(2**20 - 1)
_SENTENCE = re.compile(r"[^.!?\n]+")
_MAX_SWEEPS = 200
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their weights and an intercept. Weights are non-negative, so no term can offset another."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that the text as a whole is toxic.

        Null and empty texts get the minimum possible score. Duplicate rows are not deduplicated.
        """
        score_batch = partial(
            _score, terms=self.terms, weights=self.weights, intercept=self.intercept
        )
        return map_slices(
            select_id_and_text(docs), score_batch, "doc_id long, score double"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
        return anti_join_docs(
            docs,
            self.score(select_with_resolved_id(docs)).filter(
                F.col("score") >= threshold
            ),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_terms: int = 2048,
    sparsity: float = 0.1,
    pairing: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on the texts of at most ``max_rows`` rows of ``labels``, where ``label`` 1 marks a toxic ``doc_id``.

    Spark selects the ``max_terms`` terms most associated with the label and aggregates the counterfactual
    penalty, which is weighted by ``pairing``. ``sparsity`` is the L1 regularisation strength. Texts are
    deduplicated and null labels are ignored. If there are no labels, every text scores 0.5.
    """
    labelled = join_sample_texts(docs, sample_labels(labels, max_rows))
    examples = materialize(
        labelled.groupBy("text").agg(
            F.max("label").alias("label"), F.min("doc_id").alias("doc_id")
        )
    )
    terms = _select_terms_by_chi_squared(examples, max_terms)
    encode = partial(_encode, terms=terms)
    encoded = map_slices(
        examples,
        encode,
        "doc_id long, label int, terms array<int>, values array<float>",
    )
    penalty = pairing * _counterfactual_moments(examples, terms, identity_terms)
    weights, intercept = _fit_coordinate_descent(
        encoded.toArrow().sort_by("doc_id"), penalty, sparsity
    )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], intercept)


def _count_terms(
    words: Words, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (term hash, text index, count) arrays sorted by term, restricted to ``vocabulary`` if given."""
    lengths = words.ends - words.starts
    text_indices = words.owners().view(np.uint64)
    keys = []
    for stem_bytes in (None, *STEM_BYTES):
        hashes = words.hashes() if stem_bytes is None else ~words.hashes(stem_bytes)
        hashes &= ~_ROW_MASK
        selected = (
            np.arange(len(hashes))
            if vocabulary is None
            else lookup_sorted_hashes(vocabulary, hashes)[0]
        )
        selected = selected[lengths[selected] >= (stem_bytes or 0)]
        keys.append(hashes[selected] | text_indices[selected])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return unique_keys & ~_ROW_MASK, (unique_keys & _ROW_MASK).view(np.int64), counts


def _features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix as (rows, term indices, values). Values saturate with term frequency, as in BM25."""
    words = Words(texts, CASE_FOLD_TABLE)
    hashes, rows, counts = _count_terms(words, terms)
    return (
        rows,
        np.searchsorted(terms, hashes),
        counts / (counts + 0.2 + words.counts[rows] / HALF_WEIGHT_WORDS),
    )


def _score(
    part: pa.RecordBatch, terms: np.ndarray, weights: np.ndarray, intercept: float
) -> Columns:
    rows, columns, values = _features(part["text"], terms)
    logits = intercept + np.bincount(rows, weights[columns] * values, len(part))
    return {"doc_id": part["doc_id"], "score": sigmoid(logits)}


def _encode(part: pa.RecordBatch, terms: np.ndarray) -> Columns:
    rows, columns, values = _features(part["text"], terms)
    order = np.argsort(rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(part)))
    return {
        "doc_id": part["doc_id"],
        "label": part["label"],
        "terms": list_column(columns[order].astype(np.int32), offsets),
        "values": list_column(values[order].astype(np.float32), offsets),
    }


def _select_terms_by_chi_squared(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms most positively associated with label 1 by a chi-squared test."""

    def count_batch(part: pa.RecordBatch) -> Columns:
        hashes, rows, _ = _count_terms(Words(part["text"], CASE_FOLD_TABLE))
        run_starts = find_run_starts(hashes)
        return {
            "term": hashes[run_starts].view(np.int64),
            "texts": np.diff(run_starts, append=len(hashes)),
            "toxic": np.add.reduceat(
                part["label"].to_numpy()[rows], run_starts, dtype=np.int64
            ),
        }

    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    counts = map_slices(
        examples, count_batch, "term long, texts long, toxic long", 2**21
    )
    totals = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    association = (F.col("toxic") - base_rate * F.col("texts")) / F.sqrt("texts")
    top_terms = top_k_rows(
        totals.filter("toxic > 1").filter(association > 0),
        association,
        max_terms,
        "term",
    )
    return np.sort(
        np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield each lowercased sentence containing an identity term, with variants using the category's other terms."""
    text = text.lower()
    for category in identity_terms:
        if len(category) < 2 or not any(term in text for term in category):
            continue
        pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, category))})\b")
        swaps = [
            dict(zip(category, [*category[shift:], *category[:shift]]))
            for shift in range(1, len(category))
        ]
        for sentence in filter(pattern.search, _SENTENCE.findall(text)):
            yield sentence, [
                pattern.sub(lambda match: swap[match[0]], sentence) for swap in swaps
            ]


def _counterfactual_moments(
    examples: DataFrame, terms: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> np.ndarray:
    """Compute the matrix M where ``w @ M @ w`` sums each sentence's mean squared counterfactual logit change."""

    def compute_moments(part: pa.RecordBatch) -> Columns:
        moments: dict[tuple[int, int], float] = {}
        for text in part["text"].to_pylist():
            for sentence, counterfactuals in generate_counterfactuals(
                text, identity_terms
            ):
                rows, columns, values = _features(
                    pa.array([sentence, *counterfactuals]), terms
                )
                term_ids, inverse = np.unique(columns, return_inverse=True)
                dense = np.zeros((len(counterfactuals) + 1, len(term_ids)))
                dense[rows, inverse] = values
                deltas = dense[1:] - dense[0]
                products = deltas.T @ deltas / len(counterfactuals)
                for a, b in zip(*np.nonzero(products)):
                    moments[term_ids[a], term_ids[b]] = (
                        moments.get((term_ids[a], term_ids[b]), 0.0) + products[a, b]
                    )
        return {
            "a": [a for a, _ in moments],
            "b": [b for _, b in moments],
            "product": list(moments.values()),
        }

    sums = (
        map_slices(examples, compute_moments, "a long, b long, product double")
        .groupBy("a", "b")
        .sum("product")
    )
    a, b, products = (column.to_numpy() for column in sums.toArrow().columns)
    matrix = np.zeros((len(terms), len(terms)))
    matrix[a, b] = products
    return matrix


def _fit_coordinate_descent(
    encoded: pa.Table, penalty: np.ndarray, sparsity: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss + ``sparsity * sum(w)`` + ``w @ penalty @ w / 2`` over w >= 0 by coordinate descent."""
    labels = encoded["label"].to_numpy()
    term_lists = encoded["terms"].combine_chunks()
    columns = term_lists.flatten().to_numpy()
    order = np.argsort(columns, kind="stable")
    offsets = lengths_to_offsets(np.bincount(columns, minlength=len(penalty)))
    all_rows = np.repeat(np.arange(len(labels)), term_lists.value_lengths().to_numpy())[
        order
    ]
    all_values = (
        encoded["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()[order]
        .astype(np.float64)
    )

    weights = np.zeros(len(penalty))
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    logits = np.full(len(labels), intercept)
    sample_weights = np.where(labels == 1, TOXIC_CLASS_WEIGHT, 1.0)
    active_set = np.arange(len(weights))
    for sweep in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for term in active_set:
            rows = all_rows[offsets[term] : offsets[term + 1]]
            values = all_values[offsets[term] : offsets[term + 1]]
            probs = sigmoid(logits[rows])
            weighted = values * sample_weights[rows]
            gradient = (
                weighted @ (probs - labels[rows]) + sparsity + penalty[term] @ weights
            )
            hessian = (
                (weighted * values) @ (probs * (1 - probs)) + penalty[term, term] + 1e-6
            )
            step = max(min(-gradient / hessian, 1.0), -1.0, -weights[term])
            weights[term] += step
            logits[rows] += step * values
        # A pseudo-count of 0.5 per class keeps the intercept finite when all labels are the same.
        probs = sigmoid(logits)
        base_prob = sigmoid(intercept)
        gradient = sample_weights @ (probs - labels) + base_prob - 0.5
        step = float(
            np.clip(
                -gradient
                / (
                    sample_weights @ (probs * (1 - probs)) + base_prob * (1 - base_prob)
                ),
                -1,
                1,
            )
        )
        intercept += step
        logits += step

        converged = (
            max(abs(step), np.abs(weights - prev_weights).max(initial=0)) < _TOLERANCE
        )
        if converged and len(active_set) == len(weights):
            break
        # Most weights stay at zero, so run a full sweep only periodically or to confirm convergence.
        active_set = (
            np.arange(len(weights))
            if converged or sweep % 10 == 0
            else np.flatnonzero(weights)
        )
    return weights, intercept
