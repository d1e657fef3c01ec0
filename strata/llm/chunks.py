"""Encode whole texts by encoding each different word once a worker.

Byte-level BPE splits a text before it merges, and a space that is followed by
something else than white space always starts a new piece. So a text can be cut
at these spaces, its chunks encoded apart, and their ids joined, with the same
result as encoding it in one go. Most chunks are words seen before.

A worker remembers at most ``MAX_KNOWN_BYTES`` of chunks and their ids, then starts anew.
Chunks of more than ``MAX_KEPT`` characters, such as a text of a script without spaces, are
encoded each time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from sys import getsizeof

import numpy as np
import pyarrow as pa

from strata.llm import words as W

MAX_KNOWN_BYTES = 100 << 20
MAX_KEPT = 100
_ENTRY = 100  # bytes that a dictionary needs for each key, besides the key and its value
_SPACE_THEN_SPACE = re.compile(r" (?=\s|$)")
_CUT = re.compile(r" (?=\S)")


class ChunkEncoder:
    """Encodes texts as little-endian 32-bit ids. ``encode_new`` encodes a list of chunks."""

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self.encode_new = encode_new
        self.known: dict[str, bytes] = {}
        self.size = 0  # bytes taken by what is known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL is an empty text."""
        split = []
        for text in texts:
            text = text or ""
            chunks = _CUT.split(text) if _SPACE_THEN_SPACE.search(text) else text.split(" ")
            # A chunk is kept without the space before it. The first has none; as no other chunk
            # starts with a space, one in front marks it.
            chunks[0] = " " + chunks[0]
            split.append(chunks)
        if self.size > MAX_KNOWN_BYTES:
            self.known, self.size = {}, 0
        new = list(set().union(*split).difference(self.known))
        found = self.encode_new([c[1:] if c.startswith(" ") else " " + c for c in new])
        self.known.update(zip(new, found))
        ids = self.known.__getitem__
        out = [b"".join(map(ids, chunks)) for chunks in split]
        self.size += _ENTRY * len(new) + sum(map(getsizeof, new)) + sum(map(getsizeof, found))
        for chunk in [c for c in new if len(c) > MAX_KEPT]:
            self.size -= _ENTRY + getsizeof(chunk) + getsizeof(self.known.pop(chunk))
        return out


def with_tokens(batches, encoder: ChunkEncoder, text_col: str, tail: bytes = b""):
    """Each batch with its text column replaced by ``tokens``, the ids and then ``tail``."""
    for batch in batches:
        at = batch.schema.get_field_index(text_col)
        for part in W.slices(batch, batch.column(at)):
            found = [ids + tail for ids in encoder.encode(part.column(at).to_pylist())]
            tokens = W.list_column(np.frombuffer(b"".join(found), np.int32), [len(x) // 4 for x in found], pa.int32())
            columns = [tokens if i == at else c for i, c in enumerate(part.columns)]
            names = ["tokens" if i == at else n for i, n in enumerate(part.schema.names)]
            yield pa.RecordBatch.from_arrays(columns, names)
