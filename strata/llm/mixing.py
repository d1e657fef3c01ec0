"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every source has a word budget. What it covers of the source in full is taken as
whole repeats; for the rest, documents with the smallest hashes are taken once more.
The threshold comes from histograms: words per source and leading hash bits, summed
up to the bucket in which the budget ends, then again within that bucket only, by the
next bits. After ``LEVELS`` rounds the last bucket holds about one document. A larger
budget only raises the threshold, so it keeps what a smaller one takes.

Only word counts and hashes are kept between the rounds; histograms have at most
``2^BITS`` rows a source after map-side summing, so a hot source costs no more than a
small one. All work is in DataFrame expressions, and reruns take the same documents.

Defined cases: NULL is one more source, ordered last. NULL and empty texts have size 0
and are taken or left without effect on the budget. Rows with the same id are taken or
left together. A source of size 0 gets a target of 0, and an empty table an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.feeds import read_table
from strata.sources.lake import shared_dir

BITS = 12
LEVELS = 3
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
MAX_BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def hash_prefix(doc_id: Column) -> Column:
    """The document's place between 0 and 2^(BITS * LEVELS)."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from ``sizes(source, size)``. The budget, ``share`` of all words, is dealt
    out by weight; weights go round the sources in code point order. What a source cannot use, because its
    target may be ``max_repeats`` times its size at most, goes to the others by weight.

    Works on one row a source. Sources are filled up in the order in which they reach their limits, so the
    level at which the remaining ones share the rest is found in one pass."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    return (sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
                   .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
                   .withColumn("full_at", F.col("most") / F.col("weight"))
                   .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
                   .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
                               / F.sum("weight").over(rest))
                   .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level")))
                               .over(everything)["level"])
                   .select("source", "source_size",
                           F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def take_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``repeats``, the times that every document of the source is taken, and ``below``:
    documents with a smaller ``place`` are taken once more. ``sizes`` has (source, size, place)."""
    state = targets.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("repeats"),
        F.lit(0).cast("long").alias("below"))
    state = state.withColumn("missing", F.col("target") - F.col("repeats") * F.col("source_size")).checkpoint()
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        inside = state.where("missing > 0").select(F.col("source").alias("_source"), "below", "missing")
        bucket = F.shiftright("place", shift)
        rows = sizes.select("source", "size", "place")
        if level == 0:
            sums = rows.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
            sums = sums.join(inside, F.col("source").eqNullSafe(F.col("_source")))
        else:
            sums = (rows.join(inside, F.col("source").eqNullSafe(F.col("_source"))
                              & (F.shiftright("place", shift + BITS) == F.shiftright("below", shift + BITS)))
                        .groupBy("source", "missing", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        running = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("total", F.sum("words").over(running))
        last = level == LEVELS - 1
        # The bucket in which the budget ends; at the last level it is taken if that comes nearer to the target.
        ends = F.col("total") - (F.col("words") / 2 if last else F.lit(0)) >= F.col("missing")
        step = (sums.groupBy(F.col("source").alias("_source"))
                    .agg(F.min(F.when(ends, F.struct("bucket", (F.col("total") - F.col("words")).alias("before"))))
                         .alias("end"), F.max("bucket").alias("top")))
        after = F.coalesce(F.col("end.bucket"), F.col("top") + 1)
        state = (state.join(step, F.col("source").eqNullSafe(F.col("_source")), "left")
                      .select("source", "source_size", "target", "repeats",
                              F.coalesce(F.shiftleft(after, shift), F.col("below")).alias("below"),
                              F.when(F.col("end").isNotNull(), F.col("missing") - F.col("end.before"))
                              .otherwise(0.0).alias("missing"))).checkpoint()
    return state.drop("missing")


def _by_source(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each row with its source's thresholds: broadcast while the sources are few, else joined by shuffle."""
    few = thresholds.limit(MAX_BROADCAST_SOURCES + 1).count() <= MAX_BROADCAST_SOURCES
    side = thresholds.withColumnRenamed("source", "_source")
    return rows.join(F.broadcast(side) if few else side, rows["source"].eqNullSafe(side["_source"])).drop("_source")


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, place) of each document, kept in the shared folder."""
    shared_dir(docs.sparkSession)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       hash_prefix(F.col("doc_id")).alias("place")).checkpoint()


def times_taken() -> Column:
    return (F.col("repeats") + (F.col("place") < F.col("below")).cast("long")).cast("long")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The documents of the mix, with ``docs``' columns, whatever their names; one taken twice is there twice."""
    sizes = document_sizes(docs)
    thresholds = take_thresholds(sizes, source_targets(sizes, weights, share)).select("source", "repeats", "below")
    rows = docs.select("source", hash_prefix(F.col("doc_id")).alias("place"), F.struct("*").alias("document"))
    copies = F.explode(F.array_repeat("document", times_taken().cast("int")))
    return _by_source(rows, thresholds).select(copies.alias("document")).select("document.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    sizes = document_sizes(read_table(spark, base_dir, "documents"))
    mixed = _by_source(sizes, take_thresholds(sizes, source_targets(sizes)))
    return mixed.select("doc_id", "size", "source_size", "target", (times_taken() * F.col("size")).alias("taken"))
