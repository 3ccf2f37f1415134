"""From raw documents to the tokens of a training mixture.

``STAGES`` lists the steps in order. Each takes ``(spark, documents, data_dir)`` and
returns a DataFrame, which is written before the next step reads it, so a step
never repeats the work of earlier ones. All but the last return documents with
the columns that came in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, jaccard_join, language_id, line_dedup, mixture
from ledgerline.llm.storage import part_by_key, stored
from ledgerline.plans.common import load
from ledgerline.session import prepare_session


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter. The
    model learns from the documents that carry a language label and labels the
    others. If none does, they stay without one."""
    prepare_session(spark)
    model = language_id.learn_languages(documents)
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = documents.withColumn("_found", language_id.language_of(model, F.col("text"), spark))
    known = found.where(F.col("_found.language") != language_id.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "_found.language")).drop("_found")


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_lines(documents).where("removed_lines = 0 or text rlike '[^\\\\s]'")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*documents.columns)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id, and
    of rows that repeat a doc_id the one that sorts first."""
    groups = stored(jaccard_join.near_duplicate_groups(documents), "document-groups")
    copies = groups.where("component_id <> doc_id").select("doc_id")
    perhaps, others = part_by_key(documents, copies, "doc_id")
    kept = perhaps.join(copies, "doc_id", "left_anti").select(*documents.columns).union(others)
    counts = groups.where("doc_id is not null").groupBy("doc_id").count()
    repeated = stored(counts.where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    rows = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*documents.columns)).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(*documents.columns).union(rows.select("row.*"))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares."""
    return mixture.mixed_documents(documents, weights=(5, 2, 1), share=1.5, most_copies=2)


def encode_tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and their number."""
    prepare_session(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = documents.select("doc_id", "source", byte_bpe.encoded(spark, F.col("text"), ranks).alias("tokens"))
    return encoded.select("doc_id", "source", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    rows = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, data_dir), name.replace(" ", "-"))
    return rows
