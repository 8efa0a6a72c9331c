"""Tests for the built-in corpus jobs and pipeline on realistic, edge-case and empty tables."""

import zlib
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from lintel.llm import jobs, statements
from lintel.sources.store import Store
from lintel.sources.tables import read_table, table_path
from tests.llm.corpus import (
    DOCUMENTS,
    to_multiset,
    apply_random_edits,
    generate_words,
    generate_text,
)

SCHEMAS = {
    "documents": DOCUMENTS,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).limit(0).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.substring_dedup, statements.WORDS_LEFT_AFTER_REPEATS),
        (jobs.benchmark_decontamination, statements.BENCHMARK_OVERLAP),
    ],
    ids=["repeats", "contamination"],
)
def test_exact_jobs_match_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(table_path(sample_dir, name)).create_view(name)
    assert to_multiset(job(spark, sample_dir).collect()) == to_multiset(
        connection.sql(statement).fetchall()
    )


@pytest.mark.parametrize(
    "job, label, fold, folds",
    [(jobs.quality_scores, "quality", 0, 5), (jobs.toxicity_scores, "toxic", 1, 3)],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, sample_dir, job, label, fold, folds
):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    rows = (
        job(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    for true_label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row[label] == true_label
        ]
        assert predictions.count(true_label) >= 0.93 * len(predictions)


@pytest.mark.parametrize(
    "job",
    [
        jobs.substring_dedup,
        jobs.secret_scan,
        jobs.quality_scores,
        jobs.embedding_dedup,
        jobs.html_extraction,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_span_counts_and_digest_include_only_known_formats(spark, frame, tmp_path):
    # The password is synthetic.
    frame(DOCUMENTS, [(1, "passwd=j8Zr3vQx1Tn6"), (2, None)]).write.parquet(
        table_path(tmp_path, "documents")
    )
    assert to_multiset(jobs.secret_scan(spark, str(tmp_path)).collect()) == to_multiset(
        [
            (
                1,
                1,
                0,
                0,
                sha256(b"assign:0:19").hexdigest(),
                "assign:0:19,credential:7:19",
            ),
            (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
        ]
    )


def test_each_pipeline_stage_writes_expected_rows(spark, documents, frame, tmp_path):
    # The insult, name and email address are synthetic.
    original_words = generate_words("original", 200)
    benchmark_text = generate_text("item", 15)
    clean = [(n, generate_text(n, 40)) for n in range(90)]
    clean += [
        (200, " ".join(original_words)),
        (201, None),
        (None, generate_text("no id", 30)),
    ]
    clean += [(202, generate_text("long", 20_000)), (203, "write to us")]
    toxic = [(n, f"{generate_text(n, 30)} you nitwit") for n in range(100, 130)] + [
        (None, "nitwit, you nitwit")
    ]
    duplicates = [
        (300, " ".join(original_words)),
        (301, apply_random_edits(original_words, 1, 2)),
        (302, ""),
        clean[0],
        clean[-2],
    ]
    contaminated = [(400, f"{generate_text(400, 30)} {benchmark_text}")]
    with_pii = [(500, "write to Zorblat jo@example.org")]
    docs_df = documents(
        clean + toxic + duplicates + contaminated + with_pii
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(table_path(tmp_path, "documents"))
    frame(SCHEMAS["labels"], [(n, 1, int(n >= 100)) for n in range(130)]).write.parquet(
        table_path(tmp_path, "labels")
    )
    frame(SCHEMAS["benchmark"], [(1, benchmark_text)]).write.parquet(
        table_path(tmp_path, "benchmark")
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    expected = {
        "toxicity": clean + duplicates + contaminated + with_pii,
        "near_dedup": clean + contaminated + with_pii,
        "decontamination": clean + with_pii,
        "pii": [*clean, (500, "write to [removed] [email]")],
    }
    for stage, rows in expected.items():
        stage_df = Store(spark, str(tmp_path / "out")).read(stage)
        assert stage_df.dtypes == docs_df.dtypes
        assert to_multiset(stage_df.select("doc_id", "text").collect()) == to_multiset(
            rows
        )
        assert stage_df.filter("n_chars != length(text) OR row != 'extra'").isEmpty()
    assert to_multiset(
        packed_df.filter("piece = 0").select("doc_id").collect()
    ) == to_multiset(row[:1] for row in expected["pii"])
