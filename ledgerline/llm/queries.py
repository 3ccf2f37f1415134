"""The operators applied to the tables of a data folder, with the settings that
suit a production run. Every function takes ``(spark, data_dir)``, reads whole
tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe, exact_dedup, hidden_markov, importance_resampling, jaccard_join, language_id, line_dedup, mixture, url_filter,
    vector_search, warc,
)
from ledgerline.plans.common import load
from ledgerline.session import work_folder

# Whole hosts or parts of them that are always taken or always left out.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# The pages table doesn't say when a page was fetched; archives state this date.
CAPTURE_DATE = "2024-01-01T00:00:00Z"


def _fold(folds: int):
    """A document's fold, by its id; one fold is held out of all learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.near_duplicate_groups(load(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a hidden Markov language model
    that learned from six folds of seven."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text", (_fold(7) == 2).alias("held_out"))
    model = hidden_markov.train(documents.where("not held_out"))
    return hidden_markov.score(documents, model, keep=("held_out",))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four folds of five."""
    documents = load(spark, data_dir, "documents")
    model = language_id.learn_languages(documents.where(_fold(5) != 0))
    return documents.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), language_id.language_of(model, F.col("text"), spark).alias("found")
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to take, by rules and by what their URLs look like."""
    return url_filter.filter_urls(load(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    vectors = load(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again: the number of tokens, and
    SHA-256 digests of the ids (decimal, joined by spaces) and of the decoded text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = load(spark, data_dir, "documents")
    rows = documents.select("doc_id", byte_bpe.round_trip(spark, F.col("text"), ranks).alias("tokens"))
    return rows.select("doc_id", "tokens.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, judged against a new index."""
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "digest-index"))
    return exact_dedup.deduplicate(load(spark, data_dir, "documents"), index)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one."""
    cleaned = line_dedup.remove_repeated_lines(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "lines", "removed_lines", "text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of each document in a mixture of one and a half times the corpus."""
    return mixture.mix(load(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most_copies=2)


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by its likeness to the benchmark texts; the tenth of
    the documents that is drawn has a rank."""
    scored = importance_resampling.resample(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to a new WARC archive and read back from it."""
    pages = load(spark, data_dir, "pages")
    folder = work_folder(spark, "web-archive")
    warc.write_archives(
        pages.select(F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")), folder, CAPTURE_DATE
    )
    return warc.read_archives(spark, folder, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
