"""Language identification by cross-parsing entropy.

A suffix automaton per language holds every substring of a sample of text in
that language. A text is parsed into the longest phrases that occur in the
sample; the better a language fits, the fewer phrases it needs. The phrases
per byte, times the logarithm of the sample's length, estimate the cross entropy
of text and language, and the language with the lowest estimate wins.

Texts are lower-cased, and everything but letters counts as space. The automata
become one transition table, and all texts of a batch walk through it side by
side, in pieces of a fixed length at whose borders a phrase ends.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerline.llm.words import text_blocks, text_bytes

PIECE_BYTES = 1024
BLOCK_BYTES = 4 << 20
UNDETERMINED = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that reads exactly the substrings of `symbols`."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new, at = len(moves), last
        moves.append({}), link.append(0), length.append(length[last] + 1)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = moves[at][symbol]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to])), link.append(link[to]), length.append(length[at] + 1)
                while at >= 0 and moves[at].get(symbol) == to:
                    moves[at][symbol] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return moves


@dataclass
class LanguageModel:
    languages: list[str]
    symbol_of_byte: np.ndarray
    #: For state row plus symbol: twice the next state row, plus one if a phrase ended.
    table: np.ndarray
    roots: np.ndarray
    weights: np.ndarray

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases that each text (a row) needs in each language (a column)."""
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        pieces = np.maximum(1, -(-sizes // PIECE_BYTES))
        text_of = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = offsets[text_of] + nth * PIECE_BYTES
        size = np.minimum(offsets[text_of + 1] - begin, PIECE_BYTES)
        order = np.argsort(-size, kind="stable")
        begin, size = begin[order], size[order]
        symbols = self.symbol_of_byte[data]
        state = np.repeat(self.roots[:, None], len(begin), axis=1)
        count = np.zeros(state.shape, np.int32)
        active = len(begin)
        for step in range(int(size[0]) if len(size) else 0):
            while size[active - 1] <= step:
                active -= 1
            moved = self.table[state[:, :active] + symbols[begin[:active] + step]]
            count[:, :active] += moved & 1
            state[:, :active] = moved >> 1
        count += size > 0  # the phrase that the piece's end closes
        return np.stack([np.bincount(text_of[order], c, len(sizes)) for c in count], axis=1) if len(sizes) else np.zeros((0, len(count)))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Language and confidence: how much lower the winner's entropy is than
        the runner-up's, as a share of it."""
        names, scores = [], []
        for at, to in text_blocks(texts, BLOCK_BYTES):
            block = texts.slice(at, to - at)
            letters = np.asarray(pc.fill_null(pc.match_substring_regex(block, r"\p{L}"), False))
            entropy = self.phrases(pc.utf8_lower(block)) * self.weights
            best = np.argmin(entropy, axis=1)
            lowest = np.sort(entropy, axis=1)
            score = 1 - lowest[:, 0] / np.maximum(lowest[:, 1], 1e-9) if len(self.languages) > 1 else np.ones(len(block))
            names += [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters)]
            scores.append(np.where(letters, np.clip(score, 0, 1), 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["language", "score"]
        )


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Automata for a sample of text per language, in one table."""
    samples = {name: text.lower().encode() for name, text in sorted(samples.items())}
    letters = sorted({b for text in samples.values() for b in text if b >= 0x80 or chr(b).isalpha()})
    # Symbol 0 is anything but a letter, the last one a letter no sample has.
    symbol_of_byte = np.zeros(256, np.int32)
    symbol_of_byte[[b for b in range(256) if b >= 0x80 or chr(b).isalpha()]] = len(letters) + 1
    symbol_of_byte[letters] = np.arange(1, len(letters) + 1)
    width, tables, roots, base = len(letters) + 2, [], [], 0
    for text in samples.values():
        moves = suffix_automaton(symbol_of_byte[np.frombuffer(text, np.uint8)].tolist())
        first = np.full(width, base, np.int64)
        for symbol, to in moves[0].items():
            first[symbol] = base + to * width
        table = np.tile(first * 2 + 1, (len(moves), 1))
        for state, steps in enumerate(moves):
            for symbol, to in steps.items():
                table[state, symbol] = (base + to * width) * 2
        tables.append(table.ravel())
        roots.append(base)
        base += table.size
    kind = np.int32 if base < 1 << 30 else np.int64
    return LanguageModel(
        list(samples), symbol_of_byte, np.concatenate(tables).astype(kind), np.array(roots, kind),
        np.array([math.log2(len(text) + 2) for text in samples.values()]),
    )


def learn_languages(labelled: DataFrame, sample_chars: int = 30_000, sample_rows: int = 40) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; rows with a null in either are ignored.

    Per language the model is fitted to at most `sample_rows` different texts and
    `sample_chars` characters, chosen by the texts' hashes with moderately long
    ones first. This bounds the model; it is not meant to grow with the corpus.
    None if no row is labelled.
    """
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    hashed = rows.select("lang", F.xxhash64("text").alias("hash"), (~F.char_length("text").between(200, 3000)).alias("odd_length"))
    order = Window.partitionBy("lang").orderBy("odd_length", "hash")
    chosen = hashed.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_rows)
    picked = [r["hash"] for r in chosen.select("hash").distinct().collect()]
    if not picked:
        return None
    samples: dict[str, str] = {}
    texts = rows.where(F.xxhash64("text").isin(picked)).distinct().collect()
    for row in sorted(texts, key=lambda r: (r["lang"], not 200 <= len(r["text"]) <= 3000, r["text"])):
        samples[row["lang"]] = (samples.get(row["lang"], "") + row["text"] + "\n")[:sample_chars]
    return build_model(samples)


def language_of(model: LanguageModel | None, text: Column, spark) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for each whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if nothing was learned. Equal estimates give the language whose
    name sorts first, with score 0.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return shared.value.predict(texts)

    # Spark would repeat a deterministic function for a filter and for each column.
    return predict.asNondeterministic()(text)
