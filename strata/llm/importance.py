"""Importance resampling: draw the documents that read most like a target corpus.

Both corpora are counted as bags of hashed n-grams. A bucket's gain is the logarithm of how
much likelier it is in the target, and a document's weight is the mean gain of its n-grams.
Weights plus Gumbel noise, made from a hash of the document's id, are scores; taking the
highest scores draws without replacement in proportion to ``exp(weight)``, and reruns draw alike.

Each task interns the n-grams of a slice of rows in an open-addressed table in NumPy: keys
are 64-bit hashes, and a slot takes an n-gram only if its bytes are equal too. A slot keeps
the n-gram's bucket and its count; each occurrence keeps its slot, through which it later
gets the bucket's gain. Both passes read whole texts; between them only ``BUCKETS`` sums
travel. Scores are whole thousandths, so there are about 10^5 different ones at most, whatever
the size of the corpus. Ranks come from the number of documents at each score and from
windows inside one score, so no task sorts all documents.

Defined cases: a NULL, empty or blank text has no n-gram and weighs 0. Documents with fewer
than ``min_words`` words are weighed but never drawn. A NULL id draws the noise of an empty
one and comes last in ties. Repeated rows score alike and are drawn each by itself. With an
empty target all gains follow from the smoothing alone.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.sources.feeds import read_table
from strata.sources.lake import shared_dir

BUCKETS = 10_000
MAX_WORDS = 1  # longest n-gram
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Slots:
    """The n-grams of some texts, each different one in a slot of an open-addressed table."""

    def __init__(self, ngrams: list[bytes]):
        size = 1 << max(4, (2 * len(ngrams)).bit_length())
        keys = np.fromiter(map(xxhash.xxh64_intdigest, ngrams), np.uint64, len(ngrams))
        spelled = np.empty(len(ngrams), object)
        spelled[:] = ngrams
        owner = np.full(size, -1)  # the occurrence whose n-gram has the slot
        #: The slot of each occurrence.
        self.of = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(ngrams))
        while len(waiting):
            at = self.of[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]  # of several that want a slot, the last gets it
            first = owner[at]
            same = keys[first] == keys[waiting]
            same[same] = spelled[first[same]] == spelled[waiting[same]]
            waiting = waiting[~same]
            self.of[waiting] = (self.of[waiting] + 1) % size
        self.taken = np.flatnonzero(owner >= 0)
        self.count = np.bincount(self.of, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[self.taken] = [zlib.crc32(g) % BUCKETS for g in spelled[owner[self.taken]]]

    def bucket_counts(self) -> np.ndarray:
        return np.bincount(self.bucket[self.taken], self.count[self.taken], BUCKETS).astype(np.int64)


def ngrams_of(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """How many words a text has, and all its runs of 1 to ``longest`` words, joined by a space. Words are runs of
    ASCII letters in lower case, digits and all other characters beyond ASCII."""
    words = WORD.findall((text or "").encode().lower())
    longer = (b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1))
    return len(words), words if longest == 1 else [*words, *longer]


def bucket_totals(texts: DataFrame, text_col: str = "text", longest: int = MAX_WORDS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for part in (part for batch in batches for part in W.slices(batch, batch.column(0))):
            found = [g for text in part.column(0).to_pylist() for g in ngrams_of(text, longest)[1]]
            total += Slots(found).bucket_counts()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """``1000 ln(p_target / p_raw)`` of each bucket, each count raised by one, rounded down."""
    t_all, s_all = int(target.sum()) + BUCKETS, int(raw.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for t, s in zip(target.tolist(), raw.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                    longest: int = MAX_WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each document; the weight is its mean gain, rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        for part in (part for batch in batches for part in W.slices(batch, batch.column(1))):
            found = [ngrams_of(text, longest) for text in part.column(1).to_pylist()]
            slots = Slots([g for _, ngrams in found for g in ngrams])
            total = np.concatenate(([0], np.cumsum(shared.value[slots.bucket][slots.of])))
            sizes = np.array([len(ngrams) for _, ngrams in found])
            ends = np.cumsum(sizes)
            weight = (total[ends] - total[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array(sizes), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    digits = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((digits + 0.5) / 4294967296)))


def draw(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``weighed`` with ``rank``: the place of each drawn document by ``score``, NULL for the others. Of the documents
    with ``min_words`` words, ``percent`` in a hundred are drawn, rounded down."""
    able = F.col("n_words") >= min_words
    per_score = weighed.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row a score: about 10^5 at most.
    places = (per_score.select("score", (F.sum("n").over(upto) - F.col("n")).alias("_before"),
                               F.floor(F.sum("n").over(everything) * percent / 100).alias("_drawn"))
                       .where("_before < _drawn"))
    inside = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    reached = weighed.where(able).join(F.broadcast(places), "score")
    drawn = (reached.withColumn("rank", (F.col("_before") + F.row_number().over(inside)).cast("long"))
                    .withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")))
                    .select(*weighed.columns, "rank"))
    rest = (weighed.join(F.broadcast(places.select("score", F.lit(True).alias("_reached"))), "score", "left")
                   .where(~able | F.col("_reached").isNull()).drop("_reached"))
    return drawn.unionByName(rest.withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS,
             longest: int = MAX_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of each document. ``rank`` counts the drawn ones from 1."""
    shared_dir(docs.sparkSession)
    gains = bucket_gains(bucket_totals(target, target_col, longest), bucket_totals(docs, text_col, longest))
    weighed = weigh_documents(docs, gains, id_col, text_col, longest)
    # Numbers only; stored, so that the counts below don't read the texts again.
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    return draw(scored, percent, min_words)


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight and score of every document, and its rank if it is drawn to resemble the benchmark texts."""
    found = resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
