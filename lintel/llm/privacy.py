"""Redact personal data (PII) and the terms that could disclose it (based on Sánchez and Batet, 2016).

Redacting an email address does little if its owner's rare surname remains next to it. An entity that occurs in
a fraction p of the documents has information content ``-log p``, and the amount a term reveals is their
pointwise mutual information (PMI). The ratio of the two is the term's disclosure: 0 for a term that is equally
common elsewhere, 1 for a term that never occurs without the entity. All counts are over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lintel.llm.batches import Columns, select_id_and_text, map_slices
from lintel.llm.identifiers import (
    IDENTIFIER_PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    normalize_identifier,
    find_identifiers,
)
from lintel.llm.spans import (
    SPANS_SCHEMA,
    Span,
    sort_spans,
    replace_spans,
    find_matching_rows,
)
from lintel.llm.vocabulary import document_frequencies, folded_words
from lintel.llm.words import WORD_PATTERN
from lintel.operators.joins import lookup_join, salted_join
from lintel.sources.scratch import materialize

KINDS = (*IDENTIFIER_KINDS, "protected", "term")

_WORD = re.compile(WORD_PATTERN)
_NUMBER = re.compile("[0-9]{2,9}")


@dataclass(frozen=True)
class PrivacyPolicy:
    """Protected entities and redaction thresholds. Words must be given with A-Z lowercased.

    The protected entities are all identifiers and the words in ``protected``. A term co-occurs with an entity
    if it appears anywhere in the same text, and is revealing if its disclosure is at least ``max_disclosure``.
    An entity found in only one text is therefore revealed by every word in it that is very rare elsewhere. To
    keep those words, raise ``min_texts``, the number of distinct texts that must contain both. ``broader`` maps a
    term to a more general one, such as a town to its region; numbers are generalised by masking trailing digits.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    protected: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)

    def ladder(self, word: str) -> list[str]:
        """Return the word and its generalisations, most specific first. A text with the word counts as containing all."""
        if _NUMBER.fullmatch(word):
            return [
                word[:prefix_length].ljust(len(word), "#")
                for prefix_length in range(len(word), 0, -1)
            ]
        terms = [word]
        while terms[-1] in self.broader and self.broader[terms[-1]] not in terms:
            terms.append(self.broader[terms[-1]])
        return terms


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return the ``doc_id``, ``spans`` (sorted by start offset) and sanitised ``text`` of each input row.

    Spans mark the identifiers ('email', 'ip', 'card', 'phone'), the 'protected' words, and each 'term' that
    reveals an entity in the same document. Entities are replaced with placeholders such as ``[email]``. A revealing
    term is replaced with its closest non-revealing generalisation, or with ``[removed]`` if there is none.

    Texts without entities, including null and empty ones, are unchanged. Duplicate rows produce duplicate results.
    """
    return _scan_and_sanitize(docs.select("doc_id", "text"), policy).selectExpr(
        "bigint(row.doc_id) AS doc_id",
        "found.spans",
        "coalesce(found.text, row.text) AS text",
    )


def sanitize(
    docs: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Sanitise the text of ``docs`` as in :func:`find_personal_data`, preserving all rows and columns.

    If given, ``length_column`` is updated to the new length in code points wherever the text changed.
    """
    updated_row = F.col("row").withField("text", F.coalesce("found.text", "row.text"))
    if length_column is not None:
        new_length = F.length("found.text").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(
            length_column, F.coalesce(new_length, F.col("row")[length_column])
        )
    return (
        _scan_and_sanitize(docs, policy)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _scan_and_sanitize(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return each input ``row`` with a ``found`` struct of its spans and sanitised text (null if there are no spans)."""
    result_schema = StructType.fromDDL(f"{SPANS_SCHEMA}, text string")
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def sanitize_batch(texts: pa.Array, terms: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for row in _rows_to_scan(texts, policy):
            results[row] = _sanitize_text(
                texts[row].as_py(), set((terms[row].as_py() or "").split("\n")), policy
            )
        return pa.array(results, arrow_type)

    hashed_df = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.col("text").cast("string")).alias("version"),
    )
    docs_with_terms = lookup_join(
        hashed_df, materialize(_find_revealing_terms(docs, policy)), "version", "left"
    )
    return docs_with_terms.select(
        "row", sanitize_batch(F.col("row.text").cast("string"), "terms").alias("found")
    )


def _find_revealing_terms(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return the newline-delimited revealing ``terms`` of each text that has any, keyed by text hash (``version``)."""
    texts = select_id_and_text(docs).select("text", F.xxhash64("text").alias("version"))
    entity_docs = materialize(
        map_slices(
            texts,
            partial(_extract_entity_rows, policy=policy),
            "version long, entities array<string>, terms array<string>",
        )
        .groupBy("version")
        .agg(
            F.count("*").alias("copies"),
            F.first("entities").alias("entities"),
            F.first("terms").alias("terms"),
        )
    )
    mentions = materialize(_count_entity_mentions(entity_docs))
    # Materialise so the next join does not compute the frequencies twice, once for sizing and once to execute.
    doc_frequencies = materialize(
        document_frequencies(docs, partial(_all_terms, policy=policy))
    )

    # Since n_both <= n_entity, a term above this frequency cannot be revealing. Round up for floating-point error.
    n_rows = docs.count()
    inverse_entity_freq = n_rows / F.col("n_entity")
    is_rare = F.col("n_docs") <= F.ceil(
        F.col("n_entity") * inverse_entity_freq ** (1 - policy.max_disclosure)
    )
    # A text's most frequent entity gives the loosest bound, which prunes most terms before the join with entities.
    docs_with_max_count = entity_docs.join(
        mentions.groupBy("version").agg(F.max("n_entity").alias("n_entity")), "version"
    )
    doc_terms = docs_with_max_count.select(
        "version", "copies", "n_entity", F.explode("terms").alias("term")
    )
    rare_terms = (
        lookup_join(doc_terms, doc_frequencies, "term").where(is_rare).drop("n_entity")
    )
    candidates = materialize(rare_terms.join(mentions, "version").where(is_rare))

    information_content = F.ln(inverse_entity_freq)
    pmi = information_content + F.ln(F.col("n_both") / F.col("n_docs"))
    pair_key = F.xxhash64("entity", "term").alias("pair")
    revealing_pairs = (
        candidates.groupBy(pair_key, "n_entity", "n_docs")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
        .where(F.col("n_texts") >= policy.min_texts)
        .where(F.try_divide(pmi, information_content) >= policy.max_disclosure)
        .select("pair")
    )
    revealing_terms = lookup_join(
        candidates.select("version", "term", pair_key),
        materialize(revealing_pairs),
        "pair",
    )
    return revealing_terms.groupBy("version").agg(
        F.array_join(F.collect_set("term"), "\n").alias("terms")
    )


def _count_entity_mentions(entity_docs: DataFrame) -> DataFrame:
    """Return each (``version``, ``entity``) pair with ``n_entity``, the number of rows containing the entity.

    Entities that occur in exactly the same texts are revealed by the same terms. They are merged and keyed by a
    hash of those texts, so that a long address list does not produce a cross product of addresses and names.
    """
    mentions = entity_docs.select(
        "version", "copies", F.explode("entities").alias("name")
    )
    entities = mentions.groupBy("name").agg(
        F.bit_xor("version").alias("entity"), F.sum("copies").alias("n_entity")
    )
    return (
        salted_join(mentions, entities, "name")
        .select("version", "entity", "n_entity")
        .distinct()
    )


def _all_terms(texts: pa.Array, policy: PrivacyPolicy) -> tuple[pa.Array, np.ndarray]:
    """Return all words in the texts plus their generalisations, and the row index of each."""
    words, row_indices = folded_words(texts)
    generalizable_indices = np.flatnonzero(
        pc.or_(pc.ascii_is_decimal(words), _is_in(words, policy.broader))
    )
    generalizations = pa.array(
        [
            policy.ladder(word)[1:]
            for word in words.take(generalizable_indices).to_pylist()
        ],
        pa.list_(pa.string()),
    )
    generalization_rows = np.repeat(
        row_indices[generalizable_indices], generalizations.value_lengths().to_numpy()
    )
    return pa.concat_arrays([words, generalizations.flatten()]), np.concatenate(
        [row_indices, generalization_rows]
    )


def _is_in(words: pa.Array, value_set: Mapping[str, str] | frozenset[str]) -> pa.Array:
    return (
        pc.is_in(words, pa.array(list(value_set)))
        if value_set
        else pa.array(np.zeros(len(words), bool))
    )


def _rows_to_scan(texts: pa.Array, policy: PrivacyPolicy) -> np.ndarray:
    """Return the row indices of the texts that may contain an entity."""
    candidate_rows = find_matching_rows(texts, IDENTIFIER_PREFILTER_PATTERN)
    if policy.protected:
        words, row_indices = folded_words(texts)
        candidate_rows = np.union1d(
            candidate_rows, row_indices[np.flatnonzero(_is_in(words, policy.protected))]
        )
    return candidate_rows


def _extract_entities_and_words(
    text: str, policy: PrivacyPolicy
) -> tuple[list[Span], list[tuple[int, int, str]]]:
    """Return a text's entity spans, and the start, end and ASCII-lowercased form of each word outside them."""
    entities = list(find_identifiers(text))
    masked_chars = list(text.encode().lower().decode())
    for _, start, end in entities:
        masked_chars[start:end] = " " * (end - start)
    words = [
        (*match.span(), match[0]) for match in _WORD.finditer("".join(masked_chars))
    ]
    entities += [
        Span("protected", start, end)
        for start, end, word in words
        if word in policy.protected
    ]
    return entities, [entry for entry in words if entry[2] not in policy.protected]


def _extract_entity_rows(part: pa.RecordBatch, policy: PrivacyPolicy) -> Columns:
    """Return one row per text that contains an entity, with its distinct entities and terms."""
    row_indices, entity_names, terms = [], [], []
    for row in _rows_to_scan(part["text"], policy):
        text = part["text"][row].as_py()
        entities, words = _extract_entities_and_words(text, policy)
        if entities:
            # Include the words inside entities, for consistency with the document frequencies.
            unique_words = {word for *_, word in words}.union(
                _WORD.findall(text.encode().lower().decode())
            )
            row_indices.append(row)
            entity_names.append(
                sorted(
                    {
                        normalize_identifier(kind, text[start:end])
                        for kind, start, end in entities
                    }
                )
            )
            terms.append(
                sorted({term for word in unique_words for term in policy.ladder(word)})
            )
    return {
        "version": part["version"].to_numpy()[row_indices],
        "entities": entity_names,
        "terms": terms,
    }


def _sanitize_text(
    text: str, revealing_terms: set[str], policy: PrivacyPolicy
) -> tuple[list[Span], str | None]:
    entities, words = _extract_entities_and_words(text, policy)
    replacements = {span: f"[{span.kind}]" for span in entities}
    word_replacements = {}
    for word in {word for *_, word in words}:
        hierarchy = policy.ladder(word)
        # A word implies all its generalisations, so its replacement must be broader than the broadest revealing one.
        for term, broader_term in zip(hierarchy, [*hierarchy[1:], "[removed]"]):
            if term in revealing_terms:
                word_replacements[word] = broader_term
    replacements |= {
        Span("term", start, end): word_replacements[word]
        for start, end, word in words
        if word in word_replacements
    }
    spans = sort_spans(replacements, KINDS)
    return spans, (
        replace_spans(text, ((span, replacements[span]) for span in spans))
        if spans
        else None
    )
