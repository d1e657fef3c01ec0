"""Near-duplicate documents: one component per group of texts that share most word n-grams.

1. *Shingles.* A text's set holds the hashes of its n-word windows. Texts with
   equal sets form a class; only its smallest id goes on, so a text with many
   copies costs as much as one.
2. *Fast similarity sketching.* The set is thrown into ``BINS`` bins in rounds,
   each with its own hash function; a bin keeps the smallest value of the first
   round that reached it, and after ``BINS`` rounds each further round sends the
   whole set to one bin, so every bin fills. The share of bins in which two sketches
   agree estimates the Jaccard similarity with Chernoff-type concentration.
3. *Banding.* Four bins make a band. Two texts with a similarity of 0.8 share none
   of the 32 bands with a probability of 5e-8.
4. *Exact verification, without all pairs of a band.* In each band every text is
   compared with the band's smallest id, on full sets. The links give components.
   Texts of one band that are still in different components may be linked to each
   other, so those pairs are compared too, but only if they can reach the
   threshold. First each is compared with the band's least edited text, which links most
   of a group of edited copies. For the rest, shingles that no other such text holds and
   parity marks of the sets bound the similarity of a pair from above, closely enough that
   few pairs below the threshold are left to verify. The bounds are still
   checked for each pair of such texts in a band, which costs time, not rows.

No step gathers a group in one task: groups are reduced by aggregates and joined
back by key, which adaptive execution splits where one key is hot.

Defined cases: texts that are NULL or have no words have an empty set and are linked
with nothing. A text with fewer words than a shingle has one shingle, the whole text.
Repeated rows with one id count once for linking and each keep their row. Rows with a
NULL id stay and are linked with nothing. Further columns of the documents are carried
along by ``drop_near_duplicates``.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.operators.graph import connected_components
from strata.sources.feeds import read_table
from strata.sources.lake import shared_dir

BINS = 128
BAND = 4
MARKS = 8  # 64-bit words of a set's parity marks; more of them tighten the bound on a difference
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUND = W.mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
_PLACE = _ROUND[:BINS // BAND, None]


def sketch(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of hashes: one value a bin."""
    out = np.full(bins, _EMPTY)
    done, at_once = 0, max(1, 1024 // len(shingles))
    while done < 2 * bins and (out == _EMPTY).any():
        rounds = np.arange(done, min(done + at_once, 2 * bins))
        value = W.mix(shingles[None, :] ^ _ROUND[rounds, None])
        place = np.where(rounds[:, None] < bins, (value % np.uint64(bins)).astype(np.int64), rounds[:, None] - bins)
        # The round is the leading part of a value, so a bin keeps what came first.
        value = (rounds[:, None].astype(np.uint64) << np.uint64(54)) | (value >> np.uint64(10))
        np.minimum.at(out, place.ravel(), value.ravel())
        done += at_once
    return out


def bands(values: np.ndarray) -> np.ndarray:
    """One hash for each run of ``BAND`` bins; the same values in another band hash differently."""
    rows = values.reshape(-1, BAND) ^ _PLACE
    out = rows[:, 0]
    for i in range(1, BAND):
        out = W.mix(out) + rows[:, i]
    return W.mix(out)


def _shingle_sets(batch: pa.RecordBatch, n: int):
    """Of each row: its id and the sorted set of its shingles."""
    for part in W.slices(batch, batch.column("text")):
        hashes, bounds = W.hashed_words(part.column("text"), W.WHITE_SPACE)
        for i, doc in enumerate(part.column("id").to_pylist()):
            yield doc, np.unique(W.hashed_ngrams(hashes[bounds[i]:bounds[i + 1]], n))


def parity_marks(shingles: np.ndarray) -> np.ndarray:
    """``MARKS`` words of bits; a shingle flips the bit that its hash names. Two sets differ in at least
    as many shingles as their marks differ in bits."""
    odd = np.bincount((shingles % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS) % 2 == 1
    return np.packbits(odd).view(np.int64)


def _sketcher(n: int):
    def run(batches):
        for batch in batches:
            ids, sizes, keys, found, lengths = [], [], [], [], []
            for doc, shingles in _shingle_sets(batch, n):
                ids.append(doc)
                sizes.append(len(shingles))
                keys.append((W.mix(shingles).sum(), np.bitwise_xor.reduce(shingles * np.uint64(2 * n + 1)))
                            if len(shingles) else (0, 0))
                found.append(bands(sketch(shingles)) if len(shingles) else np.zeros(0, np.uint64))
                lengths.append(len(found[-1]))
            if ids:
                key = np.array(keys, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]),
                     W.list_column(np.concatenate(found).view(np.int64), lengths, pa.int64())],
                    ["id", "n", "key_a", "key_b", "bands"])
    return run


def _set_writer(n: int):
    def run(batches):
        for batch in batches:
            for some in batched(_shingle_sets(batch, n), 500):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in some], pa.int64()),
                     W.list_column(np.concatenate([r[1] for r in some]).view(np.int64), [len(r[1]) for r in some],
                                   pa.int64()),
                     W.list_column(np.concatenate([parity_marks(r[1]) for r in some]), [MARKS] * len(some), pa.int64())],
                    ["id", "shingles", "marks"])
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of ids (a, b) whose full sets have a Jaccard similarity of ``percent`` or more."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
                 .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
                 .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("both"))
                 .where(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b"))


def _placed(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` with the current component of each text."""
    return (members.drop("component").join(components.withColumnRenamed("node", "id"), "id", "left")
                   .withColumn("component", F.coalesce("component", "id")))


def _open_members(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(band, component, id, n, shared, marks) of the texts that could still be linked to a text of the same band in
    another component. ``shared`` counts the shingles that another such text holds, so no intersection is larger."""
    placed = _placed(members, components)
    split = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low != high").select("band"))
    found = placed.join(split, "band", "left_semi").checkpoint()
    held = sets.join(found.select("id").distinct(), "id", "left_semi")
    alone = (held.select("id", F.explode("shingles").alias("shingle"))
                 .groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("id").alias("id")).where("texts = 1")
                 .groupBy("id").agg(F.count(F.lit(1)).alias("own")))
    able = held.join(alone, "id", "left").select(
        "id", "marks", (F.size("shingles") - F.coalesce("own", F.lit(0))).alias("shared"))
    return (found.join(able, "id").where(100 * F.col("shared") >= percent * F.col("n"))
                 .select("band", "component", "id", "n", "shared", "marks").checkpoint())


def _can_link(a: str, b: str, percent: int) -> Column:
    """Whether two open texts in different components can reach the threshold: their intersection is no larger than
    what either shares, and their difference no smaller than that of their marks."""
    common, both = F.least(f"{a}.shared", f"{b}.shared"), F.col(f"{a}.n") + F.col(f"{b}.n")
    apart = sum((F.bit_count(F.get(f"{a}.marks", F.lit(i)).bitwiseXOR(F.get(f"{b}.marks", F.lit(i))))
                 for i in range(MARKS)), start=F.lit(0))
    return ((F.col(f"{a}.component") != F.col(f"{b}.component")) & (100 * common >= percent * (both - common))
            & ((100 + percent) * apart <= (100 - percent) * both))


def _central_pairs(able: DataFrame, percent: int) -> DataFrame:
    """Pairs of each open text with the central one of its band: the one with the most shared shingles and the fewest
    of its own. In a group of edited copies that is the least edited, which links to the most others."""
    central = able.groupBy("band").agg(F.max(F.struct(
        (2 * F.col("shared") - F.col("n")).alias("weight"), "id", "n", "shared", "component", "marks")).alias("c"))
    return (able.alias("x").join(central.select("band", "c.*").alias("c"), "band").where(_can_link("x", "c", percent))
                .select(F.col("c.id").alias("a"), F.col("x.id").alias("b")).distinct())


def _remaining_pairs(able: DataFrame, percent: int) -> DataFrame:
    """All pairs of open texts of one band in different components that can reach the threshold."""
    return (able.alias("a").join(able.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.id") < F.col("b.id"))
                                 & _can_link("a", "b", percent))
                .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component) of each distinct id in ``docs(id, text)``; component is the
    smallest id that can be reached over links of ``percent`` similarity or more."""
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("id").cast("long").alias("id"), "text").where("id IS NOT NULL")
    texts = (docs.mapInArrow(_sketcher(shingle_words), "id long, n long, key_a long, key_b long, bands array<long>")
                 .checkpoint())
    classes = texts.where("n > 0").groupBy("key_a", "key_b", "n").agg(F.min("id").alias("first")).checkpoint()
    # One row a band and class; a band with one class only links nothing.
    banded = (texts.join(classes, ["key_a", "key_b", "n"]).where("id = first").dropDuplicates(["id"])
                   .select("id", "n", F.explode("bands").alias("band")))
    hubs = (banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
                  .where("hub != last").select("band", "hub"))
    members = banded.join(hubs, "band").checkpoint()
    sets = (docs.join(members.select("id").distinct(), "id", "left_semi")
                .mapInArrow(_set_writer(shingle_words), "id long, shingles array<long>, marks array<long>")
                .dropDuplicates(["id"]).checkpoint())
    links = _verified(members.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(),
                      sets, percent).checkpoint()
    first = connected_components(links, "a", "b").checkpoint()
    able = _open_members(members.select("id", "n", "band"), first, sets, percent)
    links = links.unionByName(_verified(_central_pairs(able, percent), sets, percent)).checkpoint()
    able = _placed(able, connected_components(links, "a", "b")).checkpoint()
    links = links.unionByName(_verified(_remaining_pairs(able, percent), sets, percent)).checkpoint()
    last = connected_components(links, "a", "b")
    return (texts.join(classes, ["key_a", "key_b", "n"], "left")
                 .join(last.withColumnRenamed("node", "first"), "first", "left")
                 .groupBy("id").agg(F.min("n").alias("n_shingles"),
                                    F.min(F.coalesce("component", "first", "id")).alias("component")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller id."""
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = near_duplicate_components(ids, shingle_words, percent)
    gone = found.where("component != id").select(F.col("id").alias(id_col))
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's component by 4-word shingles, and whether it is the one that stays."""
    docs = read_table(spark, base_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicate_components(docs, shingle_words=4).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))
