"""Byte-level BPE as a transducer, and decoding as a stream.

The merges of a vocabulary are compiled, as needed, into a deterministic
finite-state transducer over bytes. Every prefix of a text has exactly one
encoding, which extends the encoding of a shorter prefix by one token. A state
knows where tokens that are still open at this point may have begun, and which
token ends there. Once none is open, all tokens so far are settled and leave the
transducer; as tokens have a longest length, that takes a bounded look ahead.
States and moves are made the first time a text needs them and kept for the next.

Ranks are tiktoken rank files; texts are first split by a pattern, and each piece
is encoded by itself.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the vocabulary: English contractions, then
# runs of letters, of digits and of other signs, each with a space before, then
# white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# States that a Python worker keeps before it starts afresh, and encoded pieces that it
# keeps twice over: those met since the last change of generations, and those before.
MOST_STATES, MOST_PIECES = 200_000, 200_000
LONGEST_KEPT_PIECE = 64
NO_MERGE = 1 << 60
DECODE_TOKENS = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Transducer:
    """Encodes pieces of text by the merges that `ranks` stand for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._prepare()

    def __getstate__(self):
        return {"ranks": self.ranks}

    def __setstate__(self, state):
        self.ranks = state["ranks"]
        self._prepare()

    def _prepare(self) -> None:
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # A tree of the tokens' bytes: the node below a node by a byte, the token
        # that ends at each node (or -1), and whether the node goes on.
        self._below: dict[int, int] = {}
        self._token_at, self._goes_on = [-1], bytearray(1 + sum(map(len, self.ranks)))
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                self._goes_on[node] = 1
                to = self._below.setdefault(node << 8 | byte, len(self._token_at))
                if to == len(self._token_at):
                    self._token_at.append(-1)
                node = to
            self._token_at[node] = rank
        self._size_of = {rank: len(token) for token, rank in self.ranks.items()}
        self._outer: dict[int, tuple[list, list]] = {}
        self.pieces = EncodedPieces(self)
        self._restart()

    def _restart(self) -> None:
        # A branch is the token before it (0 for none, else one more than its rank),
        # times 2**32, and a node. A state packs its branches, eight bytes each, as a
        # worker keeps very many of them.
        start = bytes(8)
        self._states, self._ids = [start], {start: 0}
        # By state: the token that ends there (0 for none) times 2, and 1 if it certainly ends.
        self._ends = array("q", [1])
        # By byte and state: the next state. All tables share one number object a state.
        self._moves: list[dict[int, int]] = [{} for _ in range(256)]
        self._follows: dict[int, bool] = {}

    def _outer_parts(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The parts that are first, and those that are last, while merges (lowest
        rank first) build a token, each with the rank of the merge that ends it."""
        found = self._outer.get(token)
        if found is None:
            data, rank_of = self.tokens[token], self.ranks.get
            parts = [data[i : i + 1] for i in range(len(data))]
            firsts, lasts = [], []
            while len(parts) > 1:
                ranks = [rank_of(a + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
                lowest = min(ranks)
                at = ranks.index(lowest)
                if at == 0:
                    firsts.append((parts[0], lowest))
                if at == len(ranks) - 1:
                    lasts.append((parts[-1], lowest))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            found = self._outer[token] = ([*firsts, (data, NO_MERGE)], [*lasts, (data, NO_MERGE)])
        return found

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side: none may join a last
        part of the left one with a first part of the right one before both are built.
        Of merges with equal ranks the leftmost comes first."""
        firsts, rank_of = self._outer_parts(right)[0], self.ranks.get
        for last, left_ends in self._outer_parts(left)[1]:
            for first, right_ends in firsts:
                rank = rank_of(last + first, NO_MERGE)
                if rank < left_ends and rank <= right_ends and rank < NO_MERGE:
                    return False
        return True

    def _move(self, state: int, byte: int) -> int:
        """The next state after one byte.

        A state is a set of branches, one for each point where an open token may
        have begun: the token that ends at that point, and the node that the bytes
        since then lead to.
        """
        grown, ended = [], 0
        below, token_at, goes_on, follows = self._below.get, self._token_at, self._goes_on, self._follows
        for branch in memoryview(self._states[state]).cast("Q"):
            node = below((branch & 0xFFFFFFFF) << 8 | byte)
            if node is None:
                continue
            left = branch >> 32
            if not ended and (token := token_at[node]) >= 0:
                pair = left << 32 | token
                fits = not left or follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self._may_follow(left - 1, token)
                if fits:
                    ended = token + 1
            if goes_on[node]:
                grown.append(left << 32 | node)
        end = ended << 1 | (not grown)
        grown.append(ended << 32)
        new = array("Q", grown).tobytes()
        to = self._ids.setdefault(new, len(self._states))
        if to == len(self._states):
            self._states.append(new)
            self._ends.append(end)
        self._moves[byte][state] = to
        return to

    def encode_bytes(self, data: bytes) -> bytes:
        """The tokens of one piece, four bytes each."""
        if len(self._states) > MOST_STATES:
            self._restart()
        state, moves, end_at = 0, self._moves, self._ends
        out: list[int] = []
        ends: list[int] = []
        for byte in data:
            state = moves[byte].get(state) or self._move(state, byte)
            end = end_at[state]
            ends.append(end)
            if end & 1:
                out += self._settle(ends)
                ends.clear()
        if ends:
            out += self._settle(ends)
        return array("i", out).tobytes()

    def _settle(self, ends: list[int]) -> list[int]:
        """The tokens up to a point where one certainly ends, read from there back."""
        out, at = [], len(ends)
        while at:
            token = (ends[at - 1] >> 1) - 1
            out.append(token)
            at -= self._size_of[token]
        return out[::-1]


class EncodedPieces(dict):
    """The packed tokens of each piece, encoded when first asked for. Frequent pieces stay:
    when the newer ones are too many, only those not met since the last time go."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer, self.older = transducer, {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            found = self.transducer.encode_bytes(piece.encode())
        if len(piece) <= LONGEST_KEPT_PIECE:
            if len(self) >= MOST_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found


class TokenTexts:
    """The bytes of all tokens in one buffer, to turn token ids back into text."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens, default=-1) + 1)], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """Text as it becomes complete: a character whose bytes are spread over
        tokens waits for its last one. Bytes that are no UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), DECODE_TOKENS):
            part = ids[at : at + DECODE_TOKENS]
            sizes = self.sizes[part]
            ends = np.cumsum(sizes)
            places = np.repeat(self.begins[part] - ends + sizes, sizes) + np.arange(ends[-1])
            yield decoder.decode(self.data[places].tobytes())
        yield decoder.decode(b"", final=True)


class Tokenizer:
    """Encoding and decoding of whole texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer, self.pattern = Transducer(ranks), regex.compile(pattern)
        self.texts = TokenTexts(ranks)

    def encode(self, text: str) -> Iterator[int]:
        return iter(memoryview(self.encode_packed(text)).cast("i"))

    def encode_packed(self, text: str) -> bytes:
        """The tokens of a text, four bytes each."""
        return b"".join(map(self.transducer.pieces.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        return self.texts.decode(np.fromiter(ids, np.int64))


class _TokenLists:
    """Token ids of several texts, four bytes a token, however long the texts are."""

    def __init__(self, tokenizer: Tokenizer, texts: pa.Array):
        ids, self.ends = bytearray(), [0]
        for text in texts:
            ids += tokenizer.encode_packed(text.as_py() or "")
            self.ends.append(len(ids) // 4)
        self.ids = np.frombuffer(ids, np.int32)

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.ends, pa.int32()), pa.array(self.ids))

    def texts(self, tokens: TokenTexts) -> pa.Array:
        return pa.array(["".join(tokens.decode(self.ids[a:b])) for a, b in zip(self.ends, self.ends[1:])], pa.string())


def encoded(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """Token ids of each whole text; a null text has none."""
    shared = spark.sparkContext.broadcast(Tokenizer(read_ranks(ranks_path)))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _TokenLists(shared.value, texts).to_arrow()

    # Spark would repeat a deterministic function for every column that uses the ids.
    return encode.asNondeterministic()(text)


def round_trip(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """``ids``, the tokens of each whole text, and ``decoded``, the text that these ids
    give again, by one Python worker where two functions would hold one each."""
    shared = spark.sparkContext.broadcast(Tokenizer(read_ranks(ranks_path)))

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def run(texts: pa.Array) -> pa.Array:
        lists = _TokenLists(shared.value, texts)
        return pa.StructArray.from_arrays([lists.to_arrow(), lists.texts(shared.value.texts)], ["ids", "decoded"])

    return run.asNondeterministic()(text)


def decoded(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The text of each list of token ids; null for null."""
    shared = spark.sparkContext.broadcast(TokenTexts(read_ranks(ranks_path)))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([None if not x.is_valid else "".join(shared.value.decode(x.values.to_numpy())) for x in lists], pa.string())

    return decode(ids)
