"""Ranked lexical search: the best documents for each item of a set of queries, without an index.

The terms of all items go into one Aho-Corasick automaton with a space at either end of
each, and a document's separators become spaces, so a match is always a whole term. One
pass over the documents finds how many hold each term, a second one finds each document's
term frequencies and, from them, its score for every item that shares a term with it.
Rare terms weigh more, repeats add less and less, and long documents are held back. A task keeps the
best ``k`` documents of each item, so only these are compared between tasks.

The documents are read whole and never shuffled. An automaton holds the items of one block,
and blocks are cut so that their texts stay near ``BLOCK_BYTES``; a larger set of items
means more passes over the documents, not more memory.

All quantities are whole numbers, so equal documents score equally: ties go to the
smaller id.

Defined cases: a NULL text has no terms. Items without a term, or whose terms no document
holds, have no result. Rows of one item id, NULL included, are one item with the terms of all
its texts. Documents without an id count in the statistics and are never returned; repeated
rows are documents of their own.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.feeds import read_table

BLOCK_BYTES = 2_000_000
NEAREST = 10
LENGTH_PERCENT = 90  # how much of a document's length counts against it
#: Every byte's place in a text that is split into terms: A-Z in lower case, other ASCII signs as spaces.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain(text: str | None) -> bytes:
    """A text's terms in order, with at least one space on both sides of each."""
    return b" " + (text or "").encode().translate(PLAIN) + b" "


def count_terms(text: bytes, finder: ahocorasick.Automaton) -> Counter:
    """How often each of the automaton's terms, by number, occurs in a plain text."""
    return Counter(map(itemgetter(1), finder.iter(text.decode())))


class Items:
    """The terms of some items, and which items hold each."""

    def __init__(self, items: list[tuple[int | None, set[str]]]):
        self.ids = [i for i, _ in items]
        holders: dict[str, list[int]] = {}
        for place, (_, terms) in enumerate(items):
            for term in terms:
                holders.setdefault(term, []).append(place)
        self.terms = sorted(holders)
        self.holders = [np.array(holders[t]) for t in self.terms]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        return found


def term_statistics(docs: DataFrame, items: Items, text_col: str = "text") -> tuple[int, int, list[int]]:
    """Documents with a term, terms of all documents, and how many documents hold each term of the items."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches):
        finder, held, with_terms, length = shared.value.automaton(), Counter(), 0, 0
        for text in (t for batch in batches for t in batch.column(0).to_pylist()):
            text = plain(text)
            terms = len(text.split())
            with_terms, length = with_terms + (terms > 0), length + terms
            held.update(count_terms(text, finder).keys())
        rows = [(-2, with_terms), (-1, length), *held.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["term", "n"])

    rows = docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    found = dict(map(tuple, rows))
    return found.get(-2, 0), found.get(-1, 0), [found.get(i, 0) for i in range(len(items.terms))]


def _best_of_each_task(docs: DataFrame, items: Items, id_col: str, text_col: str, k: int) -> DataFrame:
    """(item_id, doc_id, score) of the ``k`` best documents of each item in each task."""
    n_docs, length, held = term_statistics(docs, items, text_col)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held]
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches):
        items, weights = shared.value
        finder, best = items.automaton(), [[] for _ in items.ids]
        least = np.ones(len(items.ids))  # the score that a document needs to be among the best
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = plain(text)
                found = count_terms(text, finder)
                if doc is None or not found:
                    continue
                size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * len(text.split()) * n_docs // length
                gains = [weights[t] * (1_000_000_000 * n // (1000 * n + 8 * size)) for t, n in found.items()]
                holders = [items.holders[t] for t in found]
                # Whole numbers far below 2^53, which doubles add without error.
                score = np.bincount(np.concatenate(holders), np.repeat(gains, [len(h) for h in holders]),
                                    len(items.ids))
                for i in np.flatnonzero(score >= least).tolist():
                    if len(best[i]) < k:
                        heapq.heappush(best[i], (int(score[i]), -doc))
                    else:
                        heapq.heappushpop(best[i], (int(score[i]), -doc))
                    if len(best[i]) == k:
                        least[i] = best[i][0][0]
        rows = [(item, -doc, score) for item, found in zip(items.ids, best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                         ["item_id", "doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(search, "item_id long, doc_id long, score long")


def _blocks(items: DataFrame, id_col: str, text_col: str):
    """The items in blocks of about ``BLOCK_BYTES`` of text."""
    items = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        terms: dict[int | None, set[str]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            terms.setdefault(item, set()).update(t.decode() for t in plain(text).split())
        yield Items(sorted(terms.items(), key=lambda i: (i[0] is None, i[0])))


def search_documents(docs: DataFrame, items: DataFrame, k: int = NEAREST, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best documents of each item, the best first."""
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    for block in _blocks(items, item_col, item_text_col):
        if block.terms:
            best = _best_of_each_task(docs, block, id_col, text_col, k).withColumn("rank", F.row_number().over(order))
            found = found.unionByName(best.where(F.col("rank") <= k))
    return found


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that read most like each benchmark item."""
    return search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
