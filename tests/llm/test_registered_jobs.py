"""The jobs over whole tables: held-out folds, settings, and tables without rows."""

from __future__ import annotations

import os
import zlib

import pytest

import corpus_pipeline
from ledgerline.llm import queries

TABLES = ("documents", "pages", "benchmark", "embeddings")


def _fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_held_out_documents(spark, small):
    for job, folds, held in ((queries.document_likelihoods, 7, 2), (queries.document_languages, 5, 0)):
        rows = job(spark, small).collect()
        assert len(rows) == 200
        assert all(r["held_out"] == (_fold(r["doc_id"], folds) == held) for r in rows)


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).where("false").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicates, queries.document_likelihoods, queries.document_languages, queries.url_verdicts,
        queries.exact_duplicates, queries.nearest_vectors, queries.token_digests, queries.documents_without_repeated_lines,
        queries.source_mixture, queries.target_like_documents, queries.archived_pages, corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
def test_tables_without_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_pipeline(spark, small):
    rows = corpus_pipeline.run(spark, small)
    documents = spark.read.parquet(os.path.join(small, "documents.parquet"))
    assert rows.columns == ["doc_id", "source", "n_tokens", "tokens"]
    assert 0 < rows.select("doc_id").distinct().count() < documents.count()
    assert rows.join(documents, "doc_id", "left_anti").count() == 0
    assert rows.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 2
