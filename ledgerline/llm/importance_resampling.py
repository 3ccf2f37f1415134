"""Draw the documents of a corpus that look most like a target collection.

Every text is described by its word n-grams, hashed into a fixed number of
buckets. A bucket is worth more the more frequent it is in the target than in
the corpus, and a document's weight is the mean worth of its n-grams. Gumbel
noise, fixed by seed and document id, is added to the weights, so that taking the
highest scores samples without replacement in proportion to the importance
weights, and a rerun draws the same documents.

Texts are worked through in blocks of n-grams. Each block interns its n-grams in
an open-addressed table of numpy arrays, so bucket numbers are computed once for
each distinct n-gram, and everything for an occurrence is an array lookup.

Null and empty texts have no n-grams and weight 0. A null ``doc_id`` counts as an
empty one. Rows are judged one by one, so repeated rows get equal scores and the
ranks that follow each other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

# Digits, a to z and every byte above ASCII belong to words; A to Z count as a to z.
_WORD_BYTES = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
# N-grams that are interned together, and the most bytes of a text cut into words at once.
BLOCK_GRAMS = 1 << 18
PIECE_BYTES = 1 << 20


def grams_of(text: str | None, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """The word runs of one to ``longest`` words of a text, words joined by one
    space, in pieces: the number of new words and the runs that end in them."""
    data = (text or "").encode().translate(_WORD_BYTES)
    at, before = 0, []
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        new = data[at:end].split()
        words = before + new
        grams = list(new)
        for n in range(2, longest + 1):
            first = max(0, len(before) - n + 1)
            grams += [b" ".join(words[i : i + n]) for i in range(first, len(words) - n + 1)]
        yield len(new), grams
        before = words[len(words) - longest + 1 :] if longest > 1 else []
        at = end


class GramTable:
    """An open-addressed hash table of the distinct n-grams of one block.

    ``slots`` gives each occurrence the slot of its n-gram. A slot holds the
    n-gram's bucket and its number of occurrences.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        size = 1 << max(4, (2 * len(grams)).bit_length())
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        owned = np.empty(len(grams), object)
        owned[:] = grams
        owner = np.full(size, -1, np.int64)  # the occurrence that took the slot
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(grams))
        while len(waiting):
            at = self.slots[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            other = owner[at]
            same = keys[other] == keys[waiting]
            same[same] = owned[other[same]] == owned[waiting[same]]
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        taken = np.flatnonzero(owner >= 0)
        self.buckets = np.zeros(size, np.int64)
        self.buckets[taken] = [zlib.crc32(gram) % buckets for gram in owned[owner[taken]]]
        self.counts = np.bincount(self.slots, minlength=size)


def _blocks(texts: pa.Array, longest: int) -> Iterator[tuple[list[int], list[int], list[int], list[bytes]]]:
    """Row numbers, word counts, n-gram counts and n-grams of successive pieces of texts."""
    rows, words, sizes, grams = [], [], [], []
    for row, text in enumerate(texts):
        for n_words, found in grams_of(text.as_py(), longest):
            rows.append(row)
            words.append(n_words)
            sizes.append(len(found))
            grams += found
            if len(grams) >= BLOCK_GRAMS:
                yield rows, words, sizes, grams
                rows, words, sizes, grams = [], [], [], []
    if rows:
        yield rows, words, sizes, grams


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of the ``text`` column fall in each bucket. Every task adds
    its own up first, so the driver gets one number a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, grams in _blocks(batch.column(0), longest):
                table = GramTable(grams, buckets)
                np.add.at(total, table.buckets, table.counts)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    parts = texts.select("text").mapInArrow(count, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's worth: a thousand times the log ratio of its smoothed share of
    the target to that of the corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def weigh(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, number of words and n-grams, and mean gain of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_grams, total = np.zeros((3, len(batch)), np.int64)
            for rows, words, sizes, grams in _blocks(batch.column(1), longest):
                table = GramTable(grams, len(gains))
                running = np.concatenate([[0], np.cumsum(gains[table.buckets][table.slots])])
                ends = np.cumsum(sizes)
                np.add.at(total, rows, running[ends] - running[ends - sizes])
                np.add.at(n_words, rows, words)
                np.add.at(n_grams, rows, sizes)
            columns = [batch.column(0), *map(pa.array, (n_words, n_grams, total // np.maximum(n_grams, 1)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, n_words long, n_features long, weight long"
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Score every document and rank the ``percent`` of them that are drawn.

    Both tables have a ``text`` column, ``documents`` a ``doc_id`` too; other
    columns are not read. Returns ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank`` of every row. Only documents of ``min_words``
    words or more are drawn; the others have no rank. Ties go to the smaller id.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    noise_key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(noise_key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weigh(documents, gains, longest).withColumn("score", score), "importance-scores")

    # Scores are logarithms times a thousand, so there are at most some 100,000
    # different ones. Counting the documents of each gives where its ranks begin.
    counts = scored.where(F.col("n_words") >= min_words).groupBy("score").agg(F.count("*").alias("n")).collect()
    drawn = sum(r["n"] for r in counts) * percent // 100
    before, starts = 0, []
    for r in sorted(counts, key=lambda r: -r["score"]):
        if before >= drawn:
            break
        starts.append((r["score"], before))
        before += r["n"]
    starts = scored.sparkSession.createDataFrame(starts, "score long, before long")
    ready = F.col("n_words") >= min_words
    joined = scored.join(F.broadcast(starts), "score", "left")
    # Rows that cannot be drawn are not sorted: they need no place within their score.
    candidate = ready & F.col("before").isNotNull()
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    ranked = joined.where(candidate).select(*columns, (F.col("before") + place).cast("long").alias("rank"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(joined.where(~candidate).select(*columns, F.lit(None).cast("long").alias("rank")))
