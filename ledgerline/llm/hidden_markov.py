"""Scoring documents with a hidden Markov language model.

Each word of a text is drawn by a hidden state, and states follow one another by
fixed chances, so the model learns what kind of text it is in, such as its
language, from the words so far. A state draws a word's class, and the class draws
the word by its share of the class's occurrences. The most frequent words are
classes of their own; the others are classed by their last bytes. That keeps the
states' tables small while every word of the corpus keeps its own probability.

Training is Baum-Welch. Tasks run the forward and backward recursions over their
texts and return expected counts, which Spark adds up; every pass reads the whole
corpus. Scores are exact: the forward recursion runs over the whole text, rescaled at
every word.

An end mark after the last word counts as a word. A word that training never met
has the probability of a word met zero times, where one count is added to each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import hash_words, mix, text_blocks

STATES = 8
TOP_WORDS = ENDINGS = 2048
CLASSES = TOP_WORDS + ENDINGS
#: Words whose counts every task gets; the others' counts are joined.
SHARED_WORDS = 1 << 20
#: Training cuts texts into pieces of this many words, so that short and long texts run
#: side by side. Of the moves between states only those across a cut go uncounted.
PIECE_WORDS = 256
PASSES = 5
BLOCK_BYTES = 2 << 20
END = np.uint64(1)  # the hash that stands for the end mark
_COUNTS = ", ".join(["place long", *[f"s{i} double" for i in range(STATES)]])


def _token_table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token, ends included, and where texts begin."""
    words = hash_words(texts)
    code = np.zeros(len(words.hashes), np.uint64)
    for back in range(3):
        byte = words.data[np.maximum(words.lasts - back, 0)].astype(np.uint64)
        byte[(byte >= 65) & (byte <= 90)] += np.uint64(32)
        code |= np.where(words.sizes > back, byte, np.uint64(0)) << np.uint64(8 * back)
    ending = (mix(code) % np.uint64(ENDINGS)).astype(np.int64) + TOP_WORDS
    ends = words.first_of_text[1:]
    starts = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
    return np.insert(words.hashes, ends, END), np.insert(ending, ends, TOP_WORDS), starts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each block's words; nothing is held from block to block."""
    for batch in batches:
        texts = batch.column("text")
        for at, to in text_blocks(texts, 8 * BLOCK_BYTES):
            hashes, ending, _ = _token_table(texts.slice(at, to - at))
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(ending[first]), pa.array(n)], ["word", "ending", "n"])


@dataclass
class Vocabulary:
    """What tasks know of the training words: sorted hashes, classes and counts of
    the frequent ones, and the logarithm of each class's total."""

    words: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    log_class_total: np.ndarray

    def look_up(self, hashes: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of every token; the count is -1 where it must be joined."""
        distinct, place = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), max(len(self.words) - 1, 0))
        known = self.words[at] == distinct if len(self.words) else np.zeros(len(distinct), bool)
        counts = np.where(known, self.counts[at] if len(self.words) else 0, -1)[place]
        classes = np.where(known, self.classes[at] if len(self.words) else 0, -1)[place]
        return np.where(classes >= 0, classes, ending), counts


@dataclass
class Parameters:
    start: np.ndarray
    moves: np.ndarray
    #: A row per class, a column per state.
    draws: np.ndarray


@dataclass
class Model:
    vocabulary: Broadcast
    parameters: Parameters
    #: All training words with their counts, frequent or not.
    words: DataFrame
    tokens: int
    distinct: int


class _Sequences:
    """Sequences of classes side by side, longest first, so that at every step
    those still running are the first ones."""

    def __init__(self, begin: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.begin, self.sizes = begin[self.order], sizes[self.order]
        steps = int(self.sizes[0]) if len(sizes) else 0
        self.running = np.searchsorted(-self.sizes, -np.arange(steps), "left")


def _forward(p: Parameters, classes: np.ndarray, seq: _Sequences, keep: list | None = None) -> np.ndarray:
    """Natural log probability of each sequence; `keep` gets the scaled forward
    values and scales of every step."""
    log, values = np.zeros(len(seq.begin)), None
    for step, n in enumerate(seq.running.tolist()):
        drawn = p.draws[classes[seq.begin[:n] + step]]
        values = (p.start if values is None else values[:n] @ p.moves) * drawn
        scale = values.sum(axis=1)
        values /= scale[:, None]
        log[:n] += np.log(scale)
        if keep is not None:
            keep.append((values, scale, drawn))
    out = np.empty(len(log))
    out[seq.order] = log
    return out


def _expected_counts(vocabulary: Broadcast, parameters: Parameters):
    """A task's expected counts: a row per class, per state moved from, and one of starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, totals = parameters, np.zeros((CLASSES + STATES + 1, STATES))
        for batch in batches:
            texts = batch.column("text")
            for at, to in text_blocks(texts, BLOCK_BYTES):
                hashes, ending, starts = _token_table(texts.slice(at, to - at))
                classes, _ = vocabulary.value.look_up(hashes, ending)
                sizes = np.diff(starts)
                pieces = -(-sizes // PIECE_WORDS)
                nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = np.repeat(starts[:-1], pieces) + nth * PIECE_WORDS
                seq = _Sequences(begin, np.minimum(np.repeat(starts[1:], pieces) - begin, PIECE_WORDS))
                steps: list = []
                _forward(p, classes, seq, steps)
                shares, later = np.empty((len(classes), STATES)), None
                for step in range(len(steps) - 1, -1, -1):
                    values, _, _ = steps[step]
                    after = np.ones_like(values)
                    if later is not None:
                        totals[CLASSES : CLASSES + STATES] += (values[: len(later)].T @ later) * p.moves
                        after[: len(later)] = later @ p.moves.T
                    share = values * after
                    shares[seq.begin[: len(values)] + step] = share
                    later = steps[step][2] * after / steps[step][1][:, None]
                    if step == 0:
                        totals[-1] += share[(nth == 0)[seq.order]].sum(axis=0)
                for state in range(STATES):
                    totals[:CLASSES, state] += np.bincount(classes, shares[:, state], CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), *map(pa.array, totals.T)], ["place", *[f"s{i}" for i in range(STATES)]])

    return run


def _update(counts: np.ndarray, class_shares: np.ndarray) -> Parameters:
    """New parameters from expected counts, smoothed towards the corpus's shares."""
    draws = counts[:CLASSES] + 10 * class_shares[:, None]
    moves, start = counts[CLASSES:-1] + 0.1, counts[-1] + 0.1
    return Parameters(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), draws / draws.sum(axis=0))


def train(documents: DataFrame) -> Model:
    """Learn from the ``text`` of all rows.

    A null text is empty and teaches only the end mark. Without rows the model
    gives every token the same probability.
    """
    spark = documents.sparkSession
    documents = documents.select("text")
    words = stored(
        documents.mapInArrow(_count_words, "word long, ending long, n long").groupBy("word").agg(F.sum("n").alias("n"), F.first("ending").alias("ending")),
        "word-counts",
    )
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The lowest count at which the words with at least that count fit in the shared table.
    least, shared = 1, 0
    by_count = sorted(((r["n"], r["count"]) for r in words.groupBy("n").count().collect()), reverse=True)
    for n, many in by_count:
        shared += many
        if shared > SHARED_WORDS:
            least = n + 1
            break
    table = words.where(F.col("n") >= least).toArrow()
    hashes, counts = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
    classes = table.column("ending").to_numpy().copy()
    top = np.lexsort((hashes, -counts))[:TOP_WORDS]
    classes[top] = np.arange(len(top))
    order = np.argsort(hashes)

    class_total, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        class_total[row["ending"]], class_words[row["ending"]] = row["n"], row["words"]
    endings = table.column("ending").to_numpy()
    np.subtract.at(class_total, endings[top], counts[top])
    np.subtract.at(class_words, endings[top], 1)
    log_total = np.log10(class_total + class_words + 1)
    log_total[: len(top)] = np.log10(counts[top] + 1)  # a class of one word always draws it
    class_total[: len(top)] = counts[top]
    vocabulary = spark.sparkContext.broadcast(Vocabulary(hashes[order], classes[order], counts[order], log_total))

    shares = (class_total + 1) / (class_total + 1).sum()
    rng = np.random.default_rng(11)
    draws = shares[:, None] * rng.lognormal(0, 0.5, (CLASSES, STATES))
    moves = np.full((STATES, STATES), 0.1 / STATES) + np.eye(STATES) * 0.9
    parameters = Parameters(np.full(STATES, 1 / STATES), moves, draws / draws.sum(axis=0))
    for _ in range(PASSES):
        sums = documents.mapInArrow(_expected_counts(vocabulary, parameters), _COUNTS).groupBy("place").agg(
            *[F.sum(f"s{i}").alias(f"s{i}") for i in range(STATES)]
        ).toArrow()
        counted = np.zeros((CLASSES + STATES + 1, STATES))
        counted[sums.column("place").to_numpy()] = np.stack([sums.column(i + 1).to_numpy() for i in range(STATES)], axis=1)
        parameters = _update(counted, shares)
    return Model(vocabulary, parameters, words, totals[0], totals[1])


def score(documents: DataFrame, model: Model, keep: tuple[str, ...] = ()) -> DataFrame:
    """Log probability (base 10) of every whole text.

    ``documents`` needs ``doc_id`` and ``text`` and may have columns to ``keep``; a
    null text is empty. Rows are scored one by one, whatever their doc_id.

    Returns ``doc_id``, the kept columns, ``n_tokens``, ``n_known`` (tokens that
    training met), ``train_tokens``, ``base_score`` (under single-word shares with
    one added to every count) and ``score`` (under the model).
    """
    log_all = math.log10(model.tokens + model.distinct + 1)
    vocabulary, parameters = model.vocabulary, model.parameters

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base:double,score:double,rare:array<struct<word:long,n:long>>>")
    def describe(texts: pa.Array) -> pa.Array:
        columns, rare = [[np.zeros(0)] for _ in range(4)], []
        for at, to in text_blocks(texts, 4 * BLOCK_BYTES):
            hashes, ending, starts = _token_table(texts.slice(at, to - at))
            classes, counts = vocabulary.value.look_up(hashes, ending)
            sizes = np.diff(starts)
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            own = np.log10(np.maximum(counts, 0) + 1)
            hidden = _forward(parameters, classes, _Sequences(starts[:-1], sizes)) / math.log(10)
            total = lambda x: np.bincount(text_of, x, len(sizes))
            columns[0].append(sizes)
            columns[1].append(total(counts > 0))
            columns[2].append(total(own - log_all))
            columns[3].append(hidden + total(own - vocabulary.value.log_class_total[classes]))
            unknown = np.flatnonzero(counts < 0)
            ends = np.searchsorted(text_of[unknown], np.arange(len(sizes) + 1))
            for a, b in zip(ends[:-1], ends[1:]):
                words, n = np.unique(hashes[unknown[a:b]], return_counts=True)
                rare.append([{"word": w, "n": c} for w, c in zip(words.view(np.int64).tolist(), n.tolist())])
        tokens, known, base, found = (np.concatenate(c) for c in columns)
        kind = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(found), pa.array(rare, kind)],
            ["n_tokens", "n_known", "base", "score", "rare"],
        )

    described = documents.select("doc_id", *keep, F.monotonically_increasing_id().alias("row"), describe("text").alias("x"))
    scored = stored(described.select("doc_id", *keep, "row", "x.*"), "scored-documents")
    # Words outside the shared table bring their counts by a join.
    rare = (
        scored.select("row", F.inline("rare"))
        .join(model.words.select("word", F.col("n").alias("count")), "word")
        .groupBy("row")
        .agg(F.sum("n").alias("known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("own"))
    )
    own = F.coalesce("own", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", *keep, "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + own).alias("base_score"),
        (F.col("score") + own).alias("score"),
    )
