"""Hashing the words of many texts at once, inside Spark tasks.

A word is a run of characters other than space and the control characters tab
to carriage return; A to Z count as lower case. All of these are single bytes
in UTF-8, so the words of a whole Arrow column can be cut and hashed over its
byte buffer with a few numpy passes, without creating a Python object a word.

Every word becomes a 64-bit hash: a polynomial in the positions of its bytes,
read off a running sum, then mixed. The buffer is worked through in blocks cut
at white space, so temporary arrays stay small however long a text is.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def is_space_table() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


_SPACE = is_space_table()


def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte, A to Z sharing those of a to z."""
    values = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTE = _byte_values()


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, from the zeroth."""
    up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts (one
    more than texts). Null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Blocks of the buffer that cut no word: each ends at white space or at
    the end of a text, and is about BLOCK_BYTES long unless one word is longer."""
    at, end = 0, len(data)
    while at < end:
        to = min(at + BLOCK_BYTES, end)
        if to < end:
            spaces = np.flatnonzero(_SPACE[data[at:to]])
            text_end = int(offsets[np.searchsorted(offsets, to, "right") - 1])
            to = max(at + int(spaces[-1]) + 1 if len(spaces) else at, text_end)
            if to <= at:  # one long word: go on to its end
                to = int(offsets[np.searchsorted(offsets, at, "right")])
                after = at + BLOCK_BYTES
                while after < to:
                    spaces = np.flatnonzero(_SPACE[data[after : after + BLOCK_BYTES]])
                    if len(spaces):
                        to = after + int(spaces[0]) + 1
                        break
                    after += BLOCK_BYTES
        yield at, to
        at = to


@dataclass
class Words:
    """The words of a string column, in order."""

    hashes: np.ndarray
    #: Position of the last byte of each word in `data`, and its length in bytes.
    lasts: np.ndarray
    sizes: np.ndarray
    #: Number of the first word of each text (one more than texts).
    first_of_text: np.ndarray
    data: np.ndarray


def hash_words(texts: pa.Array) -> Words:
    """Cut and hash the words of all texts."""
    data, offsets = text_bytes(texts)
    hashes, lasts, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    starts_of_text = offsets[:-1]
    for at, to in word_spans(data, offsets):
        part = data[at:to]
        word = ~_SPACE[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        inside = starts_of_text[np.searchsorted(starts_of_text, at) : np.searchsorted(starts_of_text, to)] - at
        first[inside] = word[inside]
        last = word.copy()
        last[:-1] &= ~word[1:] | first[1:]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _powers(max(BLOCK_BYTES, 1 << int(len(part) - 1).bit_length()))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * up[: len(part)], out=total[1:])
        value = (total[last + 1] - total[first]) * down[first]
        hashes.append(mix(value + (last - first).astype(np.uint64)))
        lasts.append(last + at)
        sizes.append(last - first + 1)
    lasts = np.concatenate(lasts)
    return Words(np.concatenate(hashes), lasts, np.concatenate(sizes), np.searchsorted(lasts, offsets), data)


def text_blocks(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column holding about `most_bytes` of text each."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, to
        at = to
