"""Tests that corpus operators return the same results when keys are salted and when shuffle files are lost."""

import pytest

from lintel.llm import privacy
from lintel.llm.contamination import find_contamination
from lintel.llm.jobs import default_tokenizer_path
from lintel.llm.near_copies import near_duplicate_classes
from lintel.llm.packing import pack_documents
from lintel.llm.repeats import remove_repeated_passages
from lintel.operators import joins
from tests.llm.corpus import apply_random_edits, generate_words, generate_text

# The name and email address are synthetic.
PASSAGE = [*generate_words("passage", 120), "ask", "zorblat", "at", "jo@example.org"]
ROWS = [
    *((n, generate_text(n, 60)) for n in range(40)),
    *((100 + n, apply_random_edits(PASSAGE, n, 1)) for n in range(20)),
    *[(200, " ".join(PASSAGE))] * 30,
    *[(None, " ".join(PASSAGE))] * 8,
    (300, None),
]
OPERATORS = {
    "repeats": remove_repeated_passages,
    "near_copies": near_duplicate_classes,
    "contamination": lambda docs_df: find_contamination(
        docs_df, docs_df.filter("doc_id = 100").selectExpr("1 item_id", "text")
    ),
    "privacy": privacy.find_personal_data,
    "packing": lambda docs_df: pack_documents(
        docs_df, default_tokenizer_path(), capacity=128
    ),
}


def collect_sorted(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_unchanged_by_salting_and_shuffle_file_loss(
    spark, documents, monkeypatch, operator
):
    docs_df = documents(ROWS)
    expected = collect_sorted(operator(docs_df))

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    salted_df = operator(docs_df)
    assert collect_sorted(salted_df) == expected

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted(salted_df) == expected


def test_corpus_terms_are_counted_in_a_single_pass(spark, documents, monkeypatch):
    texts_read = spark.sparkContext.accumulator(0)
    original_all_terms = privacy._all_terms

    def spy_all_terms(texts, policy):
        texts_read.add(len(texts))
        return original_all_terms(texts, policy)

    monkeypatch.setattr(privacy, "_all_terms", spy_all_terms)
    privacy.find_personal_data(documents(ROWS)).collect()
    assert texts_read.value == len(ROWS)
