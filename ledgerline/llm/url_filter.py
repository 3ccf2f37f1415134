"""Filtering URLs by rules and by a ratio of character language models.

Rules name a host and the start of a path, and the longest rule that fits a URL
decides. The URLs that rules decide are also examples: a variable-order Markov
model over characters is trained on the accepted ones and another on the rejected
ones. A URL that no rule fits is judged by the difference of its log likelihoods
under the two, divided by its length, against a threshold calibrated on
examples that were kept out of the training.

Every distinct character sequence has a count of its own, under its 64-bit hash,
so the estimates mean the same however many URLs there are. The model learns from a
bounded number of different URLs, chosen by their hashes, because its counts (24 bytes
for each sequence) go to every task that judges URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import mix, text_blocks, text_bytes

#: Characters of context at most.
ORDER = 5
#: Weight of the shorter context's estimate, in observations.
SMOOTHING = 4.0
BLOCK_BYTES = 1 << 20
CALIBRATION_BINS = 4000
#: About as many different URLs as the model learns from at most.
MOST_EXAMPLES = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without a ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = [F.lit(None).cast("struct<n:int,rule:string,verdict:string>")]  # gives an empty set of rules a type
    for rule, verdict in rules.items():
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("n"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found))


def _sequences(urls: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each context length from 0: the URL of every character, and the hashes of
    the character with its context and of the context alone."""
    data, offsets = text_bytes(urls)
    url_of = np.repeat(np.arange(len(urls)), np.diff(offsets))
    inside = np.arange(len(data)) - offsets[url_of]
    value = data.astype(np.uint64)
    value[(data >= 65) & (data <= 90)] += np.uint64(32)
    context = np.zeros(len(data), np.uint64)
    for length in range(ORDER + 1):
        if length:  # before the first character of a URL stands a mark
            earlier = np.full(len(data), 256, np.uint64)
            earlier[length:] = np.where(inside[length:] >= length, value[:-length], np.uint64(256))
            context = mix(context + earlier + np.uint64(length << 16))
        sequence = mix(context ^ ((value + np.uint64(1)) << np.uint64(40)))
        yield url_of, sequence.view(np.int64), context.view(np.int64)


@dataclass
class UrlModel:
    #: Hashes of all sequences and contexts, in ascending order.
    hashes: np.ndarray
    #: How often accepted (first row) and rejected URLs have each of them.
    counts: np.ndarray
    threshold: float = 0.0

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.counts[:, at], 0)

    def scores(self, urls: pa.Array) -> np.ndarray:
        """Mean difference of log likelihoods per character; above 0 is like accepted URLs."""
        out = [np.zeros(0)]
        for at, to in text_blocks(urls, BLOCK_BYTES):
            block, chance = urls.slice(at, to - at), np.full((2, 1), 1 / 256)
            for url_of, sequence, context in _sequences(block):
                chance = (self.counts_of(sequence) + SMOOTHING * chance) / (self.counts_of(context) + SMOOTHING)
            ratio = np.log(chance[0]) - np.log(chance[1])
            size = np.maximum(np.bincount(url_of, minlength=len(block)), 1)
            out.append(np.bincount(url_of, ratio, len(block)) / size)
        return np.concatenate(out)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the sequences and contexts of each block of URLs."""
    for batch in batches:
        accepted = np.asarray(batch.column("accepted"))
        for side, rows in enumerate((accepted, ~accepted)):
            urls = batch.column("url").filter(pa.array(rows))
            for at, to in text_blocks(urls, BLOCK_BYTES):
                for _, *hashes in _sequences(urls.slice(at, to - at)):
                    for found in hashes:
                        distinct, times = np.unique(found, return_counts=True)
                        counts = [np.zeros_like(times), np.zeros_like(times)]
                        counts[side] = times
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (distinct, *counts)], ["hash", "accepted", "rejected"])


def _score(model: UrlModel, spark) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(urls))

    return score


def learn_urls(examples: DataFrame, most_examples: int = MOST_EXAMPLES) -> UrlModel | None:
    """Learn from ``url`` and ``accepted``; None unless both kinds occur.

    Of more than ``most_examples`` different URLs, about that many are used.

    One example in five, by the URL's hash, is kept for the calibration: the
    threshold is where the shares of wrongly judged accepted and rejected URLs
    add up to the least, and of several such points the one nearest to 0.
    """
    spark = examples.sparkSession
    examples = examples.select("url", "accepted").where("url is not null and accepted is not null")
    distinct = examples.agg(F.approx_count_distinct("url", 0.01)).first()[0]
    if distinct > most_examples:
        examples = examples.where(F.pmod(F.xxhash64(F.lit("example"), "url"), F.lit(1 << 30)) < (most_examples << 30) // distinct)
    kept_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    sums = (
        examples.where(~kept_out).mapInArrow(_count, "hash long, accepted long, rejected long")
        .groupBy("hash").agg(F.sum("accepted"), F.sum("rejected")).toArrow()
    )
    hashes, *counts = (column.to_numpy() for column in sums.columns)
    order = np.argsort(hashes)
    model = UrlModel(hashes[order], np.stack(counts)[:, order])
    if not model.counts.any(axis=1).all():
        return None
    # Scores beyond 10 nats a character do not occur in practice; they share the end bins.
    place = F.floor((F.least(F.greatest("score", F.lit(-10.0)), F.lit(10.0)) + 10) * CALIBRATION_BINS / 20)
    scored = examples.where(kept_out).select("accepted", _score(model, spark)("url").alias("score"))
    bins = np.zeros((2, CALIBRATION_BINS + 2))
    for row in scored.groupBy("accepted", place.alias("bin")).count().collect():
        bins[0 if row["accepted"] else 1, row["bin"] + 1] += row["count"]
    if bins.any(axis=1).all():
        below = np.cumsum(bins, axis=1) / bins.sum(axis=1, keepdims=True)
        wrong = below[0] + 1 - below[1]
        best = np.flatnonzero(wrong <= wrong.min() + 1e-12) * 20 / CALIBRATION_BINS - 10
        model.threshold = float(best[np.argmin(np.abs(best))])
    return model


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every URL of ``pages`` (columns ``page_id`` and ``url``; others are ignored).

    ``rules`` maps rules such as ``example.org/shop`` to ``allow`` or ``block``.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``score`` (the model's; null where a rule decides). A null or
    empty URL, and every URL if the rules give no examples of both kinds, has no
    evidence against it and is allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    model = learn_urls(judged.where("found is not null").select("url", (F.col("found.verdict") == "allow").alias("accepted")))
    score = F.lit(None).cast("double") if model is None else _score(model, pages.sparkSession)("url")
    judged = judged.withColumn("score", F.when(F.length("url") > 0, score))
    doubtful = F.coalesce(F.col("score") < (model.threshold if model else 0.0), F.lit(False))
    return judged.select(
        "page_id", "host", "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(doubtful, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("found").isNull(), F.col("score")).alias("score"),
    )
