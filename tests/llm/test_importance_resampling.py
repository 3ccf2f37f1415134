"""Importance resampling against plain Python. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from ledgerline.llm import importance_resampling
from ledgerline.llm.importance_resampling import GramTable, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(texts, target, percent, min_words, longest, buckets):
    bucket = lambda gram: zlib.crc32(gram.encode()) % buckets
    corpus, aim = (Counter(bucket(g) for t in group for g in features(t, longest)[1]) for group in (texts.values(), target))
    s, t = corpus.total() + buckets, aim.total() + buckets
    rows = {}
    for own, text in texts.items():
        words, grams = features(text, longest)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * s / ((corpus[b] + 1) * t))) for b in map(bucket, grams)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{own}".encode()).hexdigest()[:8], 16)
        rows[own] = [len(words), len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    ready = sorted((-r[3], own) for own, r in rows.items() if r[0] >= min_words)
    for rank, (_, own) in enumerate(ready[: percent * len(ready) // 100], 1):
        rows[own][4] = rank
    return {own: tuple(r) for own, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks(spark, monkeypatch, longest):
    monkeypatch.setattr(importance_resampling, "PIECE_BYTES", 50)
    rng = random.Random(3)
    texts = {i: " ".join(rng.choice(["Über", "a-b", "x1", "THE", "the", "漢字", "end."]) + str(rng.randrange(9)) for _ in range(rng.randrange(60))) for i in range(80)}
    texts |= {80: None, 81: "", 82: " .,; ", 83: "word " * 5000, 84: texts[1], 85: "one"}
    target = ["the x1 end", None, texts[3], "Über"]
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, score int, rank string")
    got = resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), 30, 10, longest, 50)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == expected(texts, target, 30, 10, longest, 50)


def test_empty_tables_and_repeated_rows(spark):
    some = spark.createDataFrame([(i, "a b c") for i in (1, 1, 2, None)], "doc_id long, text string")
    none = some.where("false")
    assert resample(none, some).count() == 0
    rows = resample(some, none, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]


def test_different_runs_with_one_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"ab", b"cd", b"ab", b"x", b"ef", b"cd", b"ab"]
    table = GramTable(grams, 1000)
    assert [table.counts[s] for s in table.slots] == [3, 2, 3, 1, 1, 2, 3]
    assert [table.buckets[s] for s in table.slots] == [zlib.crc32(g) % 1000 for g in grams]
