"""Quality classifier: averaged subword vectors and a softmax, trained by stochastic gradient descent.

A text's features are its words, the character n-grams of each word with a space on both
sides, and one mark for every word that repeats the one before it. Features are hashed
into buckets, and each bucket has a short learned vector. A text is the mean of its
features' vectors, and a softmax over two classes turns that into the probability that it
is good. Bucket vectors and softmax are learned together in NumPy from at most
``MAX_LABELLED`` labelled texts; a fifth of them only sets where good and bad part, which
is then moved to the probability ``cut``.

Every text is scored whole. A task computes the vector of each different word once a
slice of rows, so that common words cost a lookup. The model has a fixed size.

Defined cases: NULL, empty and blank texts have no features and score 0, as nothing speaks for
them. Without labels of both kinds every text with a word scores ``cut``. Repeated rows
score alike. Other columns, clashing names included, are carried along.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.sources.feeds import read_table

MAX_LABELLED = 6_000
BUCKETS = 1 << 15
REPEATED = BUCKETS  # the feature of a word that equals the one before it
NGRAMS = (3, 4)
SIZE = 8
ROUNDS = 6
RATE = 0.5


@dataclass(frozen=True)
class Model:
    """A vector for each bucket, the softmax's weights, and what is added to the log odds of a good text."""

    vectors: np.ndarray
    softmax: np.ndarray
    shift: float


def subwords(words: list[str]):
    """Yields (index of the word, bucket) arrays: the words themselves, then their n-grams of each length.
    The indexes of every array ascend."""
    yield np.arange(len(words)), np.fromiter((zlib.crc32(w.encode()) for w in words), np.int64, len(words)) % BUCKETS
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    spaces = np.cumsum(codes == 32)
    for n in NGRAMS:
        starts = len(codes) - n + 1
        if starts < 1:
            continue
        # A space may only stand at either end, where it marks the beginning or the end of a word.
        whole = np.flatnonzero(spaces[n - 2:n - 2 + starts] == spaces[:starts])
        value = np.full(len(whole), n, np.uint64)
        for i in range(n):
            value = W.mix(value + codes[whole + i])
        yield spaces[whole] - 1, (value % np.uint64(BUCKETS)).astype(np.int64)


def feature_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's features and how often each occurs."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    times = Counter(words)
    often = np.fromiter(times.values(), np.float64, len(times))
    total = np.zeros(BUCKETS + 1)
    for index, bucket in subwords(list(times)):
        total += np.bincount(bucket, often[index], BUCKETS + 1)
    total[REPEATED] = sum(a == b for a, b in zip(words, words[1:]))
    found = np.flatnonzero(total)
    return found, total[found]


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], cut: float = 0.5, seed: int = 1) -> Model:
    """Learn from (buckets, counts, 0 or 1) of each text."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS + 1, SIZE))
    softmax = np.zeros((SIZE, 2))
    aside, learned = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    size = Counter(label for _, _, label in learned)
    steps, total = 0, ROUNDS * len(learned)
    for _ in range(ROUNDS):
        for i in rng.permutation(len(learned)):
            buckets, counts, label = learned[i]
            share = counts / counts.sum()
            text = share @ vectors[buckets]
            odds = np.exp(text @ softmax - (text @ softmax).max())
            error = odds / odds.sum() - (np.arange(2) == label)
            # The rarer class counts as much as the other one in total.
            step = RATE * (1 - steps / total) * len(learned) / (2 * size[label])
            # The more features share a text, the less each moves it; the step is divided by their joint effect.
            vectors[buckets] -= step * share[:, None] * (softmax @ error) / np.linalg.norm(share)
            softmax -= step * np.outer(text, error)
            steps += 1
    model = Model(vectors.astype(np.float32), softmax, 0.0)
    points = [(float(log_odds((c @ model.vectors[b])[None] / c.sum(), model)[0]), label) for b, c, label in aside]
    return Model(model.vectors, softmax, math.log(cut / (1 - cut)) - _parting(points))


def _parting(points: list[tuple[float, int]]) -> float:
    """The log odds where bad and good texts part with the smallest sum of error shares, halfway between two texts."""
    points, good = sorted(points), sum(label for _, label in points)
    bad = len(points) - good
    if not good or not bad:
        return 0.0
    below = [(-math.inf, 1.0)]  # errors if the cut lies above the points so far
    for x, label in points:
        below.append((x, below[-1][1] + (1 / good if label else -1 / bad)))
    at = min(range(1, len(points)), key=lambda i: below[i][1])
    return (points[at - 1][0] + points[at][0]) / 2


def log_odds(texts: np.ndarray, model: Model) -> np.ndarray:
    return texts @ (model.softmax[:, 1] - model.softmax[:, 0]) + model.shift


def text_scores(texts: list[str | None], model: Model) -> np.ndarray:
    """The probability that each text is good."""
    split = [(t or "").split() for t in texts]
    known = {w: i for i, w in enumerate(set().union(*split))}
    scores = np.zeros(len(texts))
    if not known:
        return scores
    vectors, features = np.zeros((len(known), SIZE)), np.zeros(len(known))
    for index, bucket in subwords(list(known)):
        first = np.flatnonzero(np.diff(index, prepend=-1))
        vectors[index[first]] += np.add.reduceat(model.vectors[bucket], first)
        features[index[first]] += np.diff(first, append=len(index))
    for i, words in enumerate(split):
        if words:
            at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            repeated = np.count_nonzero(at[1:] == at[:-1])
            total = vectors[at].sum(axis=0) + repeated * model.vectors[REPEATED]
            odds = log_odds(total / (features[at].sum() + repeated), model)
            scores[i] = (1 + math.tanh(odds / 2)) / 2  # the logistic function, for any odds
    return scores


def labelled_features(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> list:
    """(buckets, counts, label) of at most ``limit`` labelled documents, those with the smallest id hashes."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                    .select("doc_id", F.col("quality").cast("int").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def count(batches):
        for batch in batches:
            for part in W.slices(batch, batch.column("text")):
                found = [feature_counts(t) for t in part.column("text").to_pylist()]
                sizes = [len(b) for b, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), W.list_column(np.concatenate([b for b, _ in found]), sizes, pa.int32()),
                     W.list_column(np.concatenate([c for _, c in found]), sizes, pa.float32())],
                    ["label", "buckets", "counts"])

    # The rows of one document may come in any order, so training sorts them.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("text", "label", F.xxhash64("doc_id", "text", "label").alias("place"))
                .repartition(8, "place").sortWithinPartitions("place").select("label", "text")
                .mapInArrow(count, "label int, buckets array<int>, counts array<float>").toArrow())
    out = []
    for batch in rows.to_batches():
        for label, buckets, counts in zip(*(batch.column(i) for i in range(3))):
            if len(buckets):
                out.append((buckets.values.to_numpy(), counts.values.to_numpy(), label.as_py()))
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, cut: float = 0.5, limit: int = MAX_LABELLED) -> Model:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, 1 for good and 0 for bad texts."""
    return train(labelled_features(docs, labels, limit), cut)


def score_quality(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the probability that each text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS vectors, whatever the corpus

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [text_scores(part.column(0).to_pylist(), shared.value) for part in W.slices(rows, texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return docs.withColumn("quality", score(F.col(text_col)))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels no model is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, base_dir: str, cut: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out. Texts that score ``cut`` are good."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, learn_quality(docs, labels, cut))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= cut).cast("int").alias("predicted"))
