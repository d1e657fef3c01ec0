"""Byte-level BPE encoding by a rank file, and decoding, with no tokenizer library.

A text is cut into pieces by a pattern, and in each piece the leftmost pair of
neighbouring tokens with the lowest rank is merged until no pair has one. A segment
tree over the piece's byte positions holds that pair at its root: leaf ``p`` has the
rank of the pair that starts at byte ``p``. A merge changes three leaves (the merged
pair, its left neighbour and the token it swallowed) and their paths to the root, so a
piece of n bytes takes O(n log n) steps. Many pieces are merged at once, one merge each
a step, with array operations over all their trees.

Defined cases: NULL and empty texts have no tokens and decode to nothing. Every text is
encoded whole, and decoding gives back its exact UTF-8 bytes. Special tokens in a text
are ordinary text. Other columns of the table are carried along; rows may repeat.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.llm.chunks import ChunkEncoder, with_tokens
from strata.sources.feeds import read_table

#: How texts are split before merging: contractions, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
_NONE = np.int64(1) << np.int64(62)
_CELLS = 1 << 18  # leaves merged at once


class BytePairs:
    """Ranks and merges of one vocabulary."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.pattern = regex.compile(pattern)
        self.token_of = dict(zip(self.ranks.values(), self.ranks))
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = np.fromiter((value for token, rank in self.ranks.items() for i in range(1, len(token))
                             if token[:i] in self.ranks and token[i:] in self.ranks
                             for value in (self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)), np.int64)
        pairs = pairs.reshape(-1, 2)
        self.pairs, self.merged = pairs[np.argsort(pairs[:, 0])].T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, ``_NONE`` where it has none; an id below zero is no token."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.merged[at], _NONE)

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """The ids of pieces of at most ``width`` bytes each; ``width`` is a power of two."""
        n = len(pieces)
        rows = np.arange(n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        inside = np.arange(width) < np.array([len(p) for p in pieces])[:, None]
        # Position ``width`` stands for "no neighbour".
        token = np.full((n, width + 1), -1, dtype=np.int64)
        token[:, :width] = np.where(inside, self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.append(np.arange(-1, width - 1), width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), _NONE, dtype=np.int64)

        def leaf(r, p, q):
            rank = self._rank(token[r, p], token[r, q])
            return np.where(rank < _NONE, rank * width + p, _NONE)

        tree[:, width:] = leaf(rows[:, None], np.arange(width)[None, :], np.arange(1, width + 1)[None, :])
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        while len(rows := rows[tree[rows, 1] < _NONE]):
            rank, p = np.divmod(tree[rows, 1], width)
            gone = after[rows, p]
            follower = after[rows, gone]
            token[rows, p], token[rows, gone] = rank, -1
            after[rows, p], before[rows, follower] = follower, p
            left = before[rows, p]
            left = np.where(left == width, p, left)
            tree[rows, width + gone] = _NONE
            tree[rows, width + left] = leaf(rows, left, p)
            tree[rows, width + p] = leaf(rows, p, follower)
            for node in (gone, left, p):
                node = node + width
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        kept = token >= 0
        ids, ends = token[kept].astype(np.int32).tobytes(), np.cumsum(kept.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        split = [[p.encode() for p in self.pattern.findall(chunk)] for chunk in chunks]
        by_width: dict[int, list[bytes]] = {}
        known = {}
        for piece in set().union(*split):
            if piece in self.ranks:
                known[piece] = np.int32(self.ranks[piece]).tobytes()
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, pieces in by_width.items():
            some = max(1, _CELLS // width)
            for i in range(0, len(pieces), some):
                known.update(zip(pieces[i:i + some], self.merge(pieces[i:i + some], width)))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_of.__getitem__, ids.tolist()))


class VerifiedEncoder:
    """Encodes texts, and fails if the ids of one don't decode to it."""

    def __init__(self, pairs: BytePairs, encoder: ChunkEncoder):
        self.pairs, self.encoder = pairs, encoder

    def encode(self, texts: list[str | None]) -> list[bytes]:
        found = self.encoder.encode(texts)
        for text, ids in zip(texts, found):
            if self.pairs.decode(np.frombuffer(ids, np.int32)) != (text or "").encode():
                raise ValueError("token ids do not decode to their text")
        return found


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> tuple[BytePairs, ChunkEncoder]:
    """Made once a worker, with all words that it has met."""
    pairs = BytePairs(rank_file)
    return pairs, ChunkEncoder(pairs.encode_chunks)


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """A rank file of a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: bytes, text_col: str = "text", verify: bool = False) -> DataFrame:
    """``docs`` with the text replaced by its token ids, ``tokens``. ``verify`` also decodes them, in the worker
    that made them, and stops the job if a text does not come back."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)  # one vocabulary, a few MB at most
    schema = ", ".join(f"`{'tokens' if n == text_col else n}` {'array<int>' if n == text_col else kind}"
                       for n, kind in docs.dtypes)

    def encode(batches):
        pairs, encoder = _vocabulary(shared.value)
        return with_tokens(batches, VerifiedEncoder(pairs, encoder) if verify else encoder, text_col)

    return docs.mapInArrow(encode, schema)


def decode_tokens(tokens: Column, spark: SparkSession, rank_file: bytes) -> Column:
    """The bytes that token ids stand for."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        pairs = _vocabulary(shared.value)[0]
        values, ends = ids.values.to_numpy(), ids.offsets.to_pylist()
        return pa.array([pairs.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode(tokens)


def _digests(rank_file):
    """For each text: its ids, what they decode to, and the digests of both."""
    def run(batches):
        pairs, encoder = _vocabulary(rank_file.value)
        token, decimal = pairs.token_of.__getitem__, {i: str(i) for i in pairs.token_of}.__getitem__
        for batch in batches:
            for part in W.slices(batch, batch.column("text")):
                rows = []
                for doc, found in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    ids = np.frombuffer(found, np.int32).tolist()
                    rows.append((doc, len(ids), sha256(",".join(map(decimal, ids)).encode()).hexdigest(),
                                 sha256(b"".join(map(token, ids))).hexdigest()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to.
    Digests are taken where the ids are made, so that no ids travel."""
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_dir))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(_digests(ranks), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
