"""Words of a text column as 64-bit hashes, computed on Arrow buffers.

A batch of texts is one run of UTF-8 bytes with an offset per row, so word
boundaries, word hashes and hashes of word n-grams are array operations over
the whole run; no Python object is made per word. A word's hash depends on
its bytes only, so it is the same in every task, run and machine.

All delimiters are ASCII, hence never part of a longer UTF-8 character. ``A-Z``
is lower-cased before splitting; other letters stay as they are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 17  # bytes hashed at a time; a longer word widens its block
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)


def delimiter_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values separate words, from inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
WHITE_SPACE = delimiter_table((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII digits, ASCII letters and every non-ASCII character.
NOT_ALPHANUMERIC = delimiter_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for value in (_BASE, inverse):
        steps = np.full(n, value, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in a row, and the n + 1 row offsets. NULL is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def hashed_words(texts: pa.Array, delimiters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the word hashes of all rows, in order, and where each row's begin;
    row i has ``hashes[bounds[i]:bounds[i + 1]]``."""
    raw, offsets = text_bytes(texts)
    hashes, starts, at = [], [], 0
    while at < len(raw):
        end = min(at + BLOCK, len(raw))
        while end < len(raw):  # move the cut to the next delimiter
            ahead = np.flatnonzero(delimiters[_LOWER[raw[end:end + 4096]]])
            if len(ahead):
                end += int(ahead[0]) + 1
                break
            end = min(end + 4096, len(raw))
        text = _LOWER[raw[at:end]]
        inside = ~delimiters[text]
        cut = np.zeros(len(text) + 1, dtype=bool)
        own = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, "right")] - at
        cut[own] = True
        before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
        after = np.concatenate((inside[1:], [False])) & ~cut[1:]
        first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
        power, inverse = _powers(max(BLOCK, 1 << (len(text) - 1).bit_length()) * 2)
        total = np.concatenate((np.zeros(1, np.uint64),
                                np.cumsum(_BYTE_VALUE[text] * power[:len(text)], dtype=np.uint64)))
        hashes.append(mix((total[last + 1] - total[first]) * inverse[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def hash_word(word: str) -> int:
    """The hash of one word, as ``hashed_words`` gives it."""
    return int(hashed_words(pa.array([word]), np.zeros(256, dtype=bool))[0][0])


def hashed_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each window of n neighbouring words; of fewer words, that of the whole sequence."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total + words[i:len(words) - n + 1 + i])
    return total


def list_column(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from all rows' values in order and each row's number of them."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def slices(batch: pa.RecordBatch, texts: pa.Array, max_bytes: int = 1 << 20):
    """The batch in runs of neighbouring rows of at most ``max_bytes`` of text (one row at least),
    which bounds the memory that a step over each run takes."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        limit = (total[start - 1] if start else 0) + max_bytes
        end = max(start + 1, int(np.searchsorted(total, limit, "right")))
        yield batch.slice(start, end - start)
        start = end
