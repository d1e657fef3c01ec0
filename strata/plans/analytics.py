"""Reports over the current lake state: listings, rankings, reach and shape.

The current state is the fold of every delivery (the "folded entries") and
the merged dimensions. Rankings use ``orderBy().limit()`` (a per-partition
top-k merged once) or a windowed ``row_number`` whose partial group limit
runs before the shuffle; distinct counts go through Spark's two-phase
distinct aggregation, which spreads a hot artist over many tasks.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import ranking
from strata.plans import gold, maintain, silver
from strata.plans import sqltext as Q
from strata.sources import feeds


def current_entries(spark: SparkSession, base_dir: str, through: int = 3) -> DataFrame:
    """Folded entries: one row per (playlist_id, position) over deliveries 1..through."""
    return maintain.fold_entry_deliveries(spark, base_dir, through)


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1. The limit is a
    top-k per partition, so only ``n`` rows per partition reach one task."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- builders --------------------------------------------------------------------------

def build_current_listing(entries: DataFrame, songs: DataFrame, albums: DataFrame,
                          artists: DataFrame) -> DataFrame:
    return gold.build_gold_playlist_tracks(entries, songs, albums, artists)


def track_playlist_counts(entries: DataFrame) -> DataFrame:
    """Per non-NULL track: distinct non-NULL playlists holding it (0 when the
    track only occurs in rows without a playlist id)."""
    return (entries.where(F.col("track_uri").isNotNull())
                   .groupBy("track_uri").agg(F.count_distinct("playlist_id").alias("playlists")))


def playlist_medians(values: DataFrame, key: str, value: str, bucket_bits: int = 12) -> DataFrame:
    """Exact median per key (the mean of the two middle values for an even
    count) of a non-NULL integral column, without ranking every row of a key
    in one task.

    Rows are first counted per (key, value), combined map-side. Values are
    then grouped into buckets of ``2 ** bucket_bits`` consecutive integers:
    running bucket totals per key locate the one or two buckets that hold
    the middle ranks, and only the distinct values of those buckets are
    ranked. Every window therefore sees bucket totals or one bucket's
    distinct values, never a key's rows, so a key holding a large share of
    the rows does not become one long sort."""
    counts = (values.where(F.col(value).isNotNull())
                    .groupBy(key, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
                    .withColumn("_b", F.shiftright(F.col("_v").cast("long"), bucket_bits)))
    buckets = counts.groupBy(key, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)
    cum = buckets.select(key, "_b", "_bc", F.sum("_bc").over(upto).alias("_upto"),
                         F.sum("_bc").over(Window.partitionBy(key)).alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1

    def holds(rank: Column, first: Column, last: Column) -> Column:
        return (first < rank) & (rank <= last)

    before = F.col("_upto") - F.col("_bc")
    targets = (cum.where(holds(lo, before, F.col("_upto")) | holds(hi, before, F.col("_upto")))
                  .select(key, "_b", before.alias("_before"), "_n"))
    inside = Window.partitionBy(key, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    ranked = (counts.join(targets, [key, "_b"])
                    .select(key, "_v", "_n",
                            (F.col("_before") + F.sum("_c").over(inside)).alias("_last"),
                            "_c"))
    first = F.col("_last") - F.col("_c")
    mid = ranked.groupBy(key).agg(
        F.max(F.when(holds(lo, first, F.col("_last")), F.col("_v"))).alias("_lo"),
        F.max(F.when(holds(hi, first, F.col("_last")), F.col("_v"))).alias("_hi"))
    return mid.select(key, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2)
                      .alias("median"))


def sequence_fingerprints(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per playlist: length and two independent sums of hashes of (rank by
    position, track), a fingerprint of the ordered song sequence computed
    without collecting it; also the ranked entries it was computed from."""
    # Chunks of 1024 positions; the one NULL position of a playlist sorts last.
    chunk = F.coalesce(F.shiftright("position", 10), F.lit(2**63 - 1))
    ranked = ranking.row_number_in_chunks(
        entries.select("playlist_id", "position", "track_uri"), ["playlist_id"], [chunk],
        [F.col("position").asc_nulls_last()], "_r").drop("position")
    h1 = F.xxhash64(F.col("_r"), F.coalesce("track_uri", F.lit("")), F.col("track_uri").isNull())
    h2 = F.hash(F.col("_r"), F.coalesce("track_uri", F.lit("")), F.col("track_uri").isNull(),
                F.lit("second"))
    return (ranked.groupBy("playlist_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(h1.cast("decimal(20,0)")).alias("f1"),
                       F.sum(h2.cast("long")).alias("f2"))), ranked


def duplicate_sequences(entries: DataFrame) -> DataFrame:
    """Playlists whose ordered song sequence equals another playlist's.
    Candidates share a fingerprint; each candidate is then compared element by
    element with its group's smallest playlist, so the result is exact
    without pairing every member with every other."""
    fp, ranked = sequence_fingerprints(entries.where(F.col("playlist_id").isNotNull()))
    # Group sizes and representatives are aggregates combined map-side, so a
    # fingerprint shared by a large share of the playlists is not one task.
    shared = (fp.groupBy("n", "f1", "f2")
                .agg(F.min("playlist_id").alias("rep"), F.count(F.lit(1)).alias("size"))
                .where(F.col("size") > 1))
    groups = fp.join(shared, ["n", "f1", "f2"]).select("playlist_id", "rep", "n")
    mine = ranked.join(groups, "playlist_id")
    theirs = ranked.select(F.col("playlist_id").alias("rep"), "_r",
                           F.col("track_uri").alias("rep_track"))
    # Members of a group have the same length, so every rank has a partner.
    agree = (mine.join(theirs, ["rep", "_r"], "left")
                 .groupBy("playlist_id", "rep", "n")
                 .agg(F.count(F.when(F.col("track_uri").eqNullSafe(F.col("rep_track")), 1))
                      .alias("same")))
    verified = agree.where(F.col("same") == F.col("n")).select("playlist_id", "rep")
    sizes = verified.groupBy("rep").agg(F.count(F.lit(1)).alias("group_size"))
    return (verified.join(sizes.where(F.col("group_size") > 1), "rep")
                    .select("playlist_id", F.col("rep").alias("group_id"), "group_size"))


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode compatibility composition (NFKC), which Spark has no built-in for."""
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFKC", x))


def normalised_title(c: Column) -> Column:
    """NFKC, then full Unicode lower case, then white-space runs to one space, trimmed."""
    lowered = F.lower(nfkc(c))
    return F.regexp_replace(F.regexp_replace(lowered, r"(?U)\s+", " "), r"^ | $", "")


# --- queries ---------------------------------------------------------------------------

def repeated_tracks_in_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    e = current_entries(spark, base_dir)
    return (e.where(F.col("playlist_id").isNotNull() & F.col("track_uri").isNotNull())
             .groupBy("playlist_id", "track_uri")
             .agg(F.count(F.lit(1)).alias("occurrences"), F.min("position").alias("first_position"))
             .where(F.col("occurrences") >= 2))


def gold_current_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    ef = feeds.entry_feed(spark, base_dir)
    entries = maintain.folded_entries(ef)
    return build_current_listing(entries, maintain.merged_song_info(ef),
                                 maintain.merged_album_info(ef), maintain.merged_artist_info(ef))


def top_tracks_by_playlists(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    counts = track_playlist_counts(current_entries(spark, base_dir))
    top = _ranked(counts, [F.col("playlists").desc(), F.col("track_uri").asc()], n)
    return top.select("rank", "track_uri", "playlists")


def top_artists_by_entries(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    ef = feeds.entry_feed(spark, base_dir)
    entries = maintain.folded_entries(ef)
    counts = (entries.where(F.col("artist_uri").isNotNull()).groupBy("artist_uri")
              .agg(F.count(F.lit(1)).alias("entries")))
    top = _ranked(counts, [F.col("entries").desc(), F.col("artist_uri").asc()], n)
    names = maintain.merged_artist_info(ef)
    return top.join(names, "artist_uri", "left").select("rank", "artist_uri", "artist_name", "entries")


def artist_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    e = current_entries(spark, base_dir)
    return (e.where(F.col("artist_uri").isNotNull()).groupBy("artist_uri")
             .agg(F.count_distinct("playlist_id").alias("playlists"),
                  F.count(F.lit(1)).alias("entries"),
                  F.count_distinct("track_uri").alias("tracks"),
                  F.count_distinct("album_uri").alias("albums")))


def album_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    e = current_entries(spark, base_dir)
    return (e.where(F.col("album_uri").isNotNull()).groupBy("album_uri")
             .agg(F.count_distinct("track_uri").alias("tracks"),
                  F.count_distinct("playlist_id").alias("playlists"),
                  F.count(F.lit(1)).alias("entries"),
                  F.sum("duration").alias("total_duration")))


def playlist_length_histogram(spark: SparkSession, base_dir: str, width: int = 10) -> DataFrame:
    e = current_entries(spark, base_dir)
    lengths = (e.where(F.col("playlist_id").isNotNull()).groupBy("playlist_id")
               .agg(F.count(F.lit(1)).alias("n")))
    bucket = (F.floor(F.col("n") / width) * width).cast("long")
    return (lengths.groupBy(bucket.alias("bucket_start"))
                   .agg(F.count(F.lit(1)).alias("playlists"), F.sum("n").alias("entries")))


def playlist_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    e = current_entries(spark, base_dir).where(
        F.col("playlist_id").isNotNull() & F.col("duration").isNotNull())
    stats = e.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("timed_entries"), F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"), F.sum("duration").alias("total_duration"))
    med = playlist_medians(e, "playlist_id", "duration")
    return stats.join(med, "playlist_id").select(
        "playlist_id", "timed_entries", "min_duration", "max_duration", "total_duration",
        F.col("median").alias("median_duration"))


def top_tracks_per_artist(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    e = current_entries(spark, base_dir)
    counts = (e.where(F.col("artist_uri").isNotNull() & F.col("track_uri").isNotNull())
               .groupBy("artist_uri", "track_uri")
               .agg(F.count_distinct("playlist_id").alias("playlists")))
    w = Window.partitionBy("artist_uri").orderBy(F.col("playlists").desc(), F.col("track_uri").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= n)
                  .select("artist_uri", "rank", "track_uri", "playlists"))


def delivery_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery: playlists and entry keys held after it and how many are new.
    A key is held from the first delivery that has it, so one pass over each
    feed finds every key's first delivery."""
    p_first = (feeds.playlist_feed(spark, base_dir).where(F.col("pid").isNotNull())
               .groupBy("pid").agg(F.min("batch").alias("b"))
               .groupBy("b").agg(F.count(F.lit(1)).alias("new_playlists")))
    e_first = (feeds.entry_feed(spark, base_dir)
               .where(F.col("pid").isNotNull() & F.col("pos").isNotNull())
               .groupBy("pid", "pos").agg(F.min("batch").alias("b"))
               .groupBy("b").agg(F.count(F.lit(1)).alias("new_entries")))
    cal = feeds.deliveries(spark, base_dir).select(F.col("batch").alias("b")).distinct()
    grown = (cal.join(p_first, "b", "left").join(e_first, "b", "left")
                .select(F.col("b").alias("batch"),
                        F.coalesce("new_playlists", F.lit(0)).cast("long").alias("new_playlists"),
                        F.coalesce("new_entries", F.lit(0)).cast("long").alias("new_entries")))
    upto = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grown.select("batch", F.sum("new_playlists").over(upto).alias("playlists"),
                        "new_playlists", F.sum("new_entries").over(upto).alias("entries"),
                        "new_entries")


def follower_weighted_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    per_batch = (feeds.playlist_feed(spark, base_dir).where(F.col("pid").isNotNull())
                 .groupBy("pid", "batch").agg(F.max("num_followers").alias("f")))
    followers = (per_batch.groupBy(F.col("pid").alias("playlist_id"))
                 .agg(F.max_by("f", F.when(F.col("f").isNotNull(), F.col("batch"))).alias("followers")))
    pairs = (current_entries(spark, base_dir).where(F.col("track_uri").isNotNull())
             .select("track_uri", "playlist_id").distinct())
    return (pairs.join(followers, "playlist_id", "left").groupBy("track_uri")
                 .agg(F.count("playlist_id").alias("playlists"), F.sum("followers").alias("followers")))


def playlist_name_themes(spark: SparkSession, base_dir: str) -> DataFrame:
    state = maintain.playlist_state_with_fixes(spark, base_dir)
    named = state.where(F.col("playlist_id").isNotNull() & F.col("playlist_name").isNotNull())
    # Equal titles are counted first, so each is normalised once.
    titles = named.groupBy("playlist_name").agg(F.count(F.lit(1)).alias("playlists"))
    themes = titles.select(normalised_title(F.col("playlist_name")).alias("theme"), "playlists")
    return themes.where(F.col("theme") != "").groupBy("theme").agg(F.sum("playlists").alias("playlists"))


def duplicate_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_sequences(current_entries(spark, base_dir))


def delivery_diff(spark: SparkSession, base_dir: str, a: int = 1, b: int = 2) -> DataFrame:
    old = silver.silver_playlist_tracks(spark, base_dir, a).select(
        "playlist_id", "position", F.col("track_uri").alias("old_track_uri"), F.lit(True).alias("_o"))
    new = silver.silver_playlist_tracks(spark, base_dir, b).select(
        F.col("playlist_id").alias("n_pid"), F.col("position").alias("n_pos"),
        F.col("track_uri").alias("new_track_uri"), F.lit(True).alias("_n"))
    on = old["playlist_id"].eqNullSafe(new["n_pid"]) & old["position"].eqNullSafe(new["n_pos"])
    j = old.join(new, on, "full")
    change = (F.when(F.col("_n").isNull(), "only_old").when(F.col("_o").isNull(), "only_new")
               .when(~F.col("old_track_uri").eqNullSafe(F.col("new_track_uri")), "track_changed"))
    return (j.select(F.coalesce("playlist_id", "n_pid").alias("playlist_id"),
                     F.coalesce("position", "n_pos").alias("position"), change.alias("change"),
                     "old_track_uri", "new_track_uri")
             .where(F.col("change").isNotNull()))


# --- reference SQL -----------------------------------------------------------------------

_FOLDED = Q.folded_entries("true")

REPEATED_TRACKS_IN_PLAYLISTS_SQL = f"""
SELECT playlist_id, track_uri, COUNT(*) AS occurrences, min(position) AS first_position
FROM ({_FOLDED}) WHERE playlist_id IS NOT NULL AND track_uri IS NOT NULL
GROUP BY playlist_id, track_uri HAVING COUNT(*) >= 2
"""

GOLD_CURRENT_TRACKS_SQL = gold.listing_sql(_FOLDED, Q.merged_dim(Q.silver_songs("true"), "track_uri"),
                                           Q.merged_dim(Q.silver_albums("true"), "album_uri"),
                                           Q.merged_dim(Q.silver_artists("true"), "artist_uri"))

TRACK_PLAYLIST_COUNTS_SQL = (f"SELECT track_uri, COUNT(DISTINCT playlist_id) AS playlists FROM ({_FOLDED}) "
                             "WHERE track_uri IS NOT NULL GROUP BY track_uri")

TOP_TRACKS_BY_PLAYLISTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY playlists DESC, track_uri ASC) AS INTEGER) AS rank,
       track_uri, playlists
FROM ({TRACK_PLAYLIST_COUNTS_SQL}) ORDER BY playlists DESC, track_uri ASC LIMIT 100
"""

TOP_ARTISTS_BY_ENTRIES_SQL = f"""
WITH c AS (SELECT artist_uri, COUNT(*) AS entries FROM ({_FOLDED})
           WHERE artist_uri IS NOT NULL GROUP BY artist_uri),
t AS (SELECT CAST(row_number() OVER (ORDER BY entries DESC, artist_uri ASC) AS INTEGER) AS rank, *
      FROM c ORDER BY entries DESC, artist_uri ASC LIMIT 20),
k AS ({Q.merged_dim(Q.silver_artists('true'), 'artist_uri')})
SELECT t.rank, t.artist_uri, k.artist_name, t.entries FROM t LEFT JOIN k ON k.artist_uri = t.artist_uri
"""

ARTIST_REACH_SQL = f"""
SELECT artist_uri, COUNT(DISTINCT playlist_id) AS playlists, COUNT(*) AS entries,
       COUNT(DISTINCT track_uri) AS tracks, COUNT(DISTINCT album_uri) AS albums
FROM ({_FOLDED}) WHERE artist_uri IS NOT NULL GROUP BY artist_uri
"""

ALBUM_SUMMARY_SQL = f"""
SELECT album_uri, COUNT(DISTINCT track_uri) AS tracks, COUNT(DISTINCT playlist_id) AS playlists,
       COUNT(*) AS entries, CAST(SUM(duration) AS BIGINT) AS total_duration
FROM ({_FOLDED}) WHERE album_uri IS NOT NULL GROUP BY album_uri
"""

PLAYLIST_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(10 * floor(n / 10) AS BIGINT) AS bucket_start, COUNT(*) AS playlists,
       CAST(SUM(n) AS BIGINT) AS entries
FROM (SELECT playlist_id, COUNT(*) AS n FROM ({_FOLDED}) WHERE playlist_id IS NOT NULL
      GROUP BY playlist_id)
GROUP BY 1
"""

PLAYLIST_DURATION_STATS_SQL = f"""
SELECT playlist_id, COUNT(*) AS timed_entries, min(duration) AS min_duration,
       max(duration) AS max_duration, CAST(SUM(duration) AS BIGINT) AS total_duration,
       CAST(median(duration) AS DOUBLE) AS median_duration
FROM ({_FOLDED}) WHERE playlist_id IS NOT NULL AND duration IS NOT NULL GROUP BY playlist_id
"""

TOP_TRACKS_PER_ARTIST_SQL = f"""
WITH c AS (SELECT artist_uri, track_uri, COUNT(DISTINCT playlist_id) AS playlists FROM ({_FOLDED})
           WHERE artist_uri IS NOT NULL AND track_uri IS NOT NULL
           GROUP BY artist_uri, track_uri)
SELECT artist_uri, CAST(rank AS INTEGER) AS rank, track_uri, playlists FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_uri ORDER BY playlists DESC, track_uri ASC) AS rank
  FROM c) WHERE rank <= 5
"""

DELIVERY_GROWTH_SQL = """
WITH p AS (SELECT pid, min(batch) AS b FROM playlist_feed WHERE pid IS NOT NULL GROUP BY pid),
e AS (SELECT pid, pos, min(batch) AS b FROM entry_feed WHERE pid IS NOT NULL AND pos IS NOT NULL
      GROUP BY pid, pos),
d AS (SELECT DISTINCT batch FROM deliveries)
SELECT d.batch,
  (SELECT COUNT(*) FROM p WHERE p.b <= d.batch) AS playlists,
  (SELECT COUNT(*) FROM p WHERE p.b = d.batch) AS new_playlists,
  (SELECT COUNT(*) FROM e WHERE e.b <= d.batch) AS entries,
  (SELECT COUNT(*) FROM e WHERE e.b = d.batch) AS new_entries
FROM d
"""

FOLLOWER_WEIGHTED_TRACKS_SQL = f"""
WITH pb AS (SELECT pid, batch, max(num_followers) AS f FROM playlist_feed WHERE pid IS NOT NULL
            GROUP BY pid, batch),
fl AS (SELECT pid, arg_max(f, batch) FILTER (WHERE f IS NOT NULL) AS followers FROM pb GROUP BY pid),
pairs AS (SELECT DISTINCT track_uri, playlist_id FROM ({_FOLDED}) WHERE track_uri IS NOT NULL)
SELECT track_uri, COUNT(playlist_id) AS playlists, CAST(SUM(followers) AS BIGINT) AS followers
FROM pairs LEFT JOIN fl ON fl.pid = pairs.playlist_id GROUP BY track_uri
"""

DELIVERY_DIFF_SQL = f"""
WITH o AS ({Q.silver_entries('batch = 1')}), n AS ({Q.silver_entries('batch = 2')}),
j AS (SELECT COALESCE(o.playlist_id, n.playlist_id) AS playlist_id,
             COALESCE(o.position, n.position) AS position,
             CASE WHEN n.batch IS NULL THEN 'only_old' WHEN o.batch IS NULL THEN 'only_new'
                  WHEN o.track_uri IS DISTINCT FROM n.track_uri THEN 'track_changed' END AS change,
             o.track_uri AS old_track_uri, n.track_uri AS new_track_uri
      FROM o FULL OUTER JOIN n ON o.playlist_id IS NOT DISTINCT FROM n.playlist_id
                              AND o.position IS NOT DISTINCT FROM n.position)
SELECT * FROM j WHERE change IS NOT NULL
"""

DUPLICATE_PLAYLISTS_SQL = f"""
WITH e AS (SELECT * FROM ({_FOLDED}) WHERE playlist_id IS NOT NULL),
s AS (SELECT playlist_id, list(track_uri ORDER BY position ASC NULLS LAST) AS seq FROM e
      GROUP BY playlist_id),
g AS (SELECT playlist_id, min(playlist_id) OVER (PARTITION BY seq) AS group_id,
             COUNT(*) OVER (PARTITION BY seq) AS group_size FROM s)
SELECT * FROM g WHERE group_size > 1
"""
