"""Stages of the corpus pipeline on small inputs. All texts here are made up for
the tests."""

from __future__ import annotations

import glob
import os
import random

import pytest

import corpus_pipeline
from ledgerline.llm import byte_bpe, jaccard_join, mixture

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, langs=(None,), ids=None):
    rows = [(i, t, langs[i % len(langs)], "web", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows if ids is None else [(i, *row[1:]) for i, row in zip(ids, rows)], SCHEMA)


def test_last_stage_returns_tokens_that_decode_to_the_texts(spark):
    texts = ["Two words", "é 漢字 🙂", "", None, "long " * 5000]
    tokenizer = byte_bpe.Tokenizer(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    rows = corpus_pipeline.encode_tokens(spark, documents(spark, texts), "").collect()
    assert {r["doc_id"]: "".join(tokenizer.decode(r["tokens"])) for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r["n_tokens"] == len(r["tokens"]) for r in rows)


def test_unlabelled_documents_stay(spark):
    texts = ["some words", "漢字", None, "", "12 ?!"]
    rows = corpus_pipeline.keep_known_languages(spark, documents(spark, texts), "").collect()
    assert {r["doc_id"]: r["lang"] for r in rows} == {0: None, 1: None}


def test_missing_labels_are_filled(spark):
    texts = ["kato miru kami toru " * 9, "schein berung einsch " * 9, "miru toka", "ungein schber", "12 ?!"]
    rows = corpus_pipeline.keep_known_languages(spark, documents(spark, texts, ["xx", "yy", None, None, "xx"]), "")
    assert rows.columns == documents(spark, []).columns
    assert {r["doc_id"]: r["lang"] for r in rows.collect()} == {0: "xx", 1: "yy", 2: "xx", 3: "yy"}


def test_rows_delivered_twice_stay_once(spark):
    texts = ["one text of its own", "another text", "one text of its own", "another text", "a third"]
    rows = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, texts, ids=[1, 2, 1, 3, 4]), "")
    assert sorted((r["doc_id"], r["text"]) for r in rows.collect()) == [(1, texts[0]), (2, texts[1]), (4, texts[4])]


def test_documents_without_an_id_stay(spark):
    texts = ["one text of its own", "another text", "one text of its own", "another text", "a third"]
    rows = documents(spark, texts, ids=[None, 2, None, 3, 4])
    groups = jaccard_join.near_duplicate_groups(rows).collect()
    assert sorted(map(tuple, groups), key=str) == sorted([(None, 1, None), (None, 1, None), (2, 1, 2), (3, 1, 2), (4, 1, 4)], key=str)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, rows, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted([texts[0], texts[0], texts[1], texts[4]])
    assert mixture.mixed_documents(rows, weights=(1,), share=1.0, most_copies=1).count() == 5


@pytest.mark.parametrize("stage", [corpus_pipeline.remove_repeated_lines, corpus_pipeline.keep_one_of_near_duplicates])
def test_texts_without_a_copy_are_not_shuffled(spark, scratch, stage):
    def shuffled() -> int:
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        return sum(os.path.getsize(f) for d in folders for f in glob.glob(f"{d.getPath()}/*/shuffle_*.data"))

    texts = [random.Random(i).randbytes(20_000).hex() for i in range(200)]
    rows = documents(spark, [*texts, texts[0]])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before = shuffled()
        stage(spark, rows, "").write.parquet(f"{scratch}/out")
        assert shuffled() - before < 2_000_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r["text"] for r in spark.read.parquet(f"{scratch}/out").collect()) == sorted(texts)
