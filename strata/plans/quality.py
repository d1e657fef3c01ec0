"""Data-quality checks on the deliveries before and after they reach the lake.

Rule counts are computed on distinct rows with their multiplicity, so the
feed is reduced (with map-side combining) before anything is joined, and
every count is per delivery with zero counts kept.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.conform import (duration_from_text, flag_from_text, is_flag_text,
                                      is_number_text)
from strata.plans import maintain, silver
from strata.plans import sqltext as Q
from strata.sources import feeds
from strata.sources.lake import new_work_path

ENTRY_RULES = ["null_key", "bad_duration", "null_duration", "null_name", "exact_repeat",
               "key_conflict", "orphan"]
PLAYLIST_RULES = ["null_key", "bad_flag", "null_flag", "exact_repeat", "key_conflict", "late",
                  "no_entries"]


def _rule_table(per_row: DataFrame, rules: list[str], batches: DataFrame) -> DataFrame:
    """Sum per-row rule counts per batch, keep batches without rows, and turn
    the rule columns into rows (batch, rule, rows)."""
    sums = per_row.groupBy("batch").agg(*[F.sum(r).alias(r) for r in rules])
    full = batches.select("batch").distinct().join(sums, "batch", "left")
    full = full.select("batch", *[F.coalesce(F.col(r), F.lit(0)).cast("long").alias(r)
                                  for r in rules])
    return full.unpivot(["batch"], rules, "rule", "rows")


def _distinct_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _conflicting(distinct_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows with how many different rows share their key.

    The rules read the count only where the key is complete. Rows with a
    NULL in the key are therefore spread over the window by a hash of the
    whole row instead of meeting in one group (the rows without a pid could
    be a large share of a delivery), and their count is not meaningful."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    spread = F.when(~complete, F.xxhash64(*distinct_rows.columns))
    w = Window.partitionBy(*keys, spread)
    return distinct_rows.withColumn("_variants", F.count(F.lit(1)).over(w))


def entry_rule_counts(entries: DataFrame, playlists: DataFrame, batches: DataFrame) -> DataFrame:
    """Rule counts per delivery. Entries are dealt out by playlist and position first, which suits both the counting
    of identical rows and the window over (batch, pid, pos), so they move once. Rows without a whole key, which
    may be many copies of few, are counted where they are read."""
    whole = F.col("pid").isNotNull() & F.col("pos").isNotNull()
    rows = functools.reduce(DataFrame.unionByName, [
        _conflicting(_distinct_rows(part), ["batch", "pid", "pos"])
        for part in (entries.where(whole).repartition("pid", "pos"), entries.where(~whole))])
    known = playlists.where(F.col("pid").isNotNull()).select("pid").distinct() \
        .withColumn("_known", F.lit(True))
    rows = rows.join(known, "pid", "left")
    n = F.col("_n")
    key_ok = F.col("pid").isNotNull() & F.col("pos").isNotNull()
    per_row = rows.select(
        "batch",
        F.when(~key_ok, n).otherwise(0).alias("null_key"),
        F.when(F.col("duration_ms").isNotNull() & ~is_number_text("duration_ms"), n)
         .otherwise(0).alias("bad_duration"),
        F.when(F.col("duration_ms").isNull(), n).otherwise(0).alias("null_duration"),
        F.when(F.col("track_name").isNull() | F.col("album_name").isNull()
               | F.col("artist_name").isNull(), n).otherwise(0).alias("null_name"),
        (n - 1).alias("exact_repeat"),
        F.when(key_ok & (F.col("_variants") > 1), n).otherwise(0).alias("key_conflict"),
        F.when(F.col("pid").isNotNull() & F.col("_known").isNull(), n).otherwise(0).alias("orphan"))
    return _rule_table(per_row, ENTRY_RULES, batches)


def playlist_rule_counts(playlists: DataFrame, entries: DataFrame,
                         calendar: DataFrame) -> DataFrame:
    rows = _conflicting(_distinct_rows(playlists), ["batch", "pid"])
    with_entries = entries.where(F.col("pid").isNotNull()).select("pid").distinct() \
        .withColumn("_has_entries", F.lit(True))
    windows = calendar.select("batch", "window_start")
    rows = rows.join(with_entries, "pid", "left").join(windows, "batch", "left")
    n = F.col("_n")
    per_row = rows.select(
        "batch",
        F.when(F.col("pid").isNull(), n).otherwise(0).alias("null_key"),
        F.when(F.col("collaborative").isNotNull() & ~is_flag_text("collaborative"), n)
         .otherwise(0).alias("bad_flag"),
        F.when(F.col("collaborative").isNull(), n).otherwise(0).alias("null_flag"),
        (n - 1).alias("exact_repeat"),
        F.when(F.col("pid").isNotNull() & (F.col("_variants") > 1), n).otherwise(0)
         .alias("key_conflict"),
        F.when(F.col("modified_at") < F.col("window_start"), n).otherwise(0).alias("late"),
        F.when(F.col("pid").isNotNull() & F.col("_has_entries").isNull(), n).otherwise(0)
         .alias("no_entries"))
    return _rule_table(per_row, PLAYLIST_RULES, calendar)


def entry_quarantine_reason(entries: DataFrame) -> DataFrame:
    reason = (F.when(F.col("pid").isNull() | F.col("pos").isNull(), F.lit("null_key"))
               .when(F.col("duration_ms").isNotNull() & ~is_number_text("duration_ms"),
                     F.lit("bad_duration")))
    return entries.withColumn("reason", reason)


def split_entries(entries: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write rows fit for the lake and quarantined rows (with a reason) to
    separate tables; together they hold every input row."""
    marked = entry_quarantine_reason(entries)
    marked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists") \
        .parquet(clean_path)
    marked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)


def correction_outcomes(per_batch: DataFrame, fixes: DataFrame) -> DataFrame:
    """For every corrected field, whether the correction is in force, or which later value replaced it. All values
    that a playlist's field ever got are put in order; the one after a correction, if any, replaced it."""
    fields = ["playlist_name", "collaborative"]
    firsts = per_batch.where("playlist_id IS NOT NULL").groupBy("playlist_id").agg(F.min("batch").alias("_first"))
    due = (fixes.select("fix_id", "playlist_id", "after_batch", *[F.col(c).isNotNull().alias(c) for c in fields])
                .join(firsts, "playlist_id", "left").withColumn("_present", F.coalesce(F.col("_first") <= F.col("after_batch"), F.lit(False))))
    given = per_batch.where("playlist_id IS NOT NULL").select(
        F.lit(None).cast("long").alias("fix_id"), "playlist_id", F.col("batch").alias("after_batch"),
        *[F.col(c).isNotNull().alias(c) for c in fields], F.lit(True).alias("_present"))
    events = (given.unionByName(due.drop("_first")).unpivot(["fix_id", "playlist_id", "after_batch", "_present"], fields, "column_name", "_set")
                   .where("_set"))
    # A delivery comes before the corrections entered after it. Those to absent playlists stand apart.
    order = Window.partitionBy("playlist_id", "column_name", "_present").orderBy("after_batch", F.col("fix_id").asc_nulls_first())
    following = F.lead(F.struct("fix_id", "after_batch")).over(order)
    outcome = (F.when(~F.col("_present"), "no_playlist").when(F.col("_next").isNull(), "in_force")
                .when(F.col("_next.fix_id").isNull(), "replaced_by_delivery").otherwise("replaced_by_fix"))
    return (events.withColumn("_next", following).where("fix_id IS NOT NULL")
                  .select("fix_id", "column_name", outcome.alias("outcome"),
                          F.when(F.col("_present"), F.col("_next.after_batch")).cast("int").alias("replaced_in")))


# --- queries --------------------------------------------------------------------------

def fix_outcomes(spark: SparkSession, base_dir: str, through: int = 3) -> DataFrame:
    """What became of every manual correction entered after deliveries 1 to ``through``."""
    feed = feeds.playlist_feed(spark, base_dir).where(F.col("batch") <= through)
    fixes = feeds.playlist_fixes(spark, base_dir).where(F.col("after_batch").between(1, through))
    return correction_outcomes(maintain.playlists_per_batch(feed), fixes)


def validate_entry_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return entry_rule_counts(feeds.entry_feed(spark, base_dir), feeds.playlist_feed(spark, base_dir),
                             feeds.deliveries(spark, base_dir))


def validate_playlist_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return playlist_rule_counts(feeds.playlist_feed(spark, base_dir),
                                feeds.entry_feed(spark, base_dir), feeds.deliveries(spark, base_dir))


def quarantine_entries(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    location = location or new_work_path(spark, "entry-quarantine")
    split_entries(feeds.entry_feed(spark, base_dir), f"{location}/clean", f"{location}/quarantined")
    q = spark.read.parquet(f"{location}/quarantined")
    return q.groupBy(*q.columns).agg(F.count(F.lit(1)).alias("count"))


def cast_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct duration text with its conversion and how many rows carry it.
    Texts are counted first, so each distinct text is converted once."""
    counted = feeds.entry_feed(spark, base_dir).groupBy("duration_ms") \
        .agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("duration_ms", duration_from_text("duration_ms").alias("duration"), "rows")


def cast_collaborative(spark: SparkSession, base_dir: str) -> DataFrame:
    counted = feeds.playlist_feed(spark, base_dir).groupBy("collaborative") \
        .agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("collaborative", flag_from_text("collaborative").alias("flag"), "rows")


def entries_before_playlist(spark: SparkSession, base_dir: str) -> DataFrame:
    e = feeds.entry_feed(spark, base_dir).where(F.col("pid").isNotNull()) \
        .groupBy("pid").agg(F.min("batch").alias("first_entry_batch"))
    p = feeds.playlist_feed(spark, base_dir).where(F.col("pid").isNotNull()) \
        .groupBy("pid").agg(F.min("batch").alias("first_record_batch"))
    return (e.join(p, "pid").where(F.col("first_entry_batch") < F.col("first_record_batch"))
             .select("pid", "first_entry_batch", "first_record_batch"))


def orphans_and_empty_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    p = feeds.playlist_feed(spark, base_dir).where(F.col("pid").isNotNull()) \
        .groupBy("pid").agg(F.count(F.lit(1)).alias("p_rows"))
    e = feeds.entry_feed(spark, base_dir).where(F.col("pid").isNotNull()) \
        .groupBy("pid").agg(F.count(F.lit(1)).alias("e_rows"))
    both = p.join(e, "pid", "full")
    return (both.where(F.col("p_rows").isNull() | F.col("e_rows").isNull())
                .select("pid", F.when(F.col("e_rows").isNull(), "empty").otherwise("orphan")
                        .alias("kind"), F.coalesce("p_rows", "e_rows").alias("rows")))


def late_playlist_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose edit time is older than the newest edit time the lake
    already holds for the playlist from earlier deliveries."""
    rows = feeds.playlist_feed(spark, base_dir).where(
        F.col("pid").isNotNull() & F.col("modified_at").isNotNull()) \
        .select("batch", "pid", "modified_at").distinct()
    per_batch = rows.groupBy("pid", "batch").agg(F.max("modified_at").alias("m"))
    earlier = Window.partitionBy("pid").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    held = per_batch.select("pid", "batch", F.max("m").over(earlier).alias("held_at"))
    lag = F.floor((F.unix_micros("held_at") - F.unix_micros("modified_at")) / F.lit(1_000_000))
    return (rows.join(held, ["pid", "batch"])
                .where(F.col("held_at").isNotNull() & (F.col("modified_at") < F.col("held_at")))
                .select("batch", "pid", "modified_at", "held_at",
                        lag.cast("long").alias("lag_seconds")))


def fix_targets_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    first = feeds.playlist_feed(spark, base_dir).where(F.col("pid").isNotNull()) \
        .groupBy(F.col("pid").alias("playlist_id")).agg(F.min("batch").alias("first_batch"))
    fixes = feeds.playlist_fixes(spark, base_dir)
    return (fixes.join(first, "playlist_id", "left")
                 .where(F.col("first_batch").isNull() | (F.col("first_batch") > F.col("after_batch")))
                 .select("fix_id", "playlist_id", "after_batch", "first_batch"))


def duration_outliers(spark: SparkSession, base_dir: str, low: int = 30_000,
                      high: int = 1_800_000) -> DataFrame:
    songs = silver.build_song_info(feeds.entry_feed(spark, base_dir), per_batch=True)
    reason = (F.when(F.col("duration") < low, F.lit("too_short"))
               .when(F.col("duration") > high, F.lit("too_long")))
    return (songs.where(F.col("duration").isNotNull())
                 .select("batch", "track_uri", "duration", reason.alias("reason"))
                 .where(F.col("reason").isNotNull()))


def collaborative_share(spark: SparkSession, base_dir: str) -> DataFrame:
    pi = maintain.playlists_per_batch(feeds.playlist_feed(spark, base_dir)) \
        .where(F.col("playlist_id").isNotNull())
    counts = pi.groupBy("batch").agg(
        F.count(F.when(F.col("collaborative"), 1)).alias("true_count"),
        F.count(F.when(~F.col("collaborative"), 1)).alias("false_count"),
        F.count(F.when(F.col("collaborative").isNull(), 1)).alias("unknown_count"))
    full = feeds.deliveries(spark, base_dir).select("batch").join(counts, "batch", "left")
    t, f = F.coalesce("true_count", F.lit(0)), F.coalesce("false_count", F.lit(0))
    return full.select("batch", t.cast("long").alias("true_count"), f.cast("long").alias("false_count"),
                       F.coalesce("unknown_count", F.lit(0)).cast("long").alias("unknown_count"),
                       F.when((t + f) > 0, t / (t + f)).cast("double").alias("share_true"))


def artist_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists delivered under more than one exact spelling, with the names
    and the one the lake keeps. The names are collected after de-duplication,
    so a list holds one artist's spellings only."""
    ef = feeds.entry_feed(spark, base_dir)
    names = ef.where(F.col("artist_uri").isNotNull() & F.col("artist_name").isNotNull()) \
        .select("artist_uri", "artist_name").distinct()
    spelled = (names.groupBy("artist_uri")
               .agg(F.count(F.lit(1)).alias("spellings"),
                    F.sort_array(F.collect_list("artist_name")).alias("names"))
               .where(F.col("spellings") >= 2))
    kept = maintain.merged_artist_info(ef).select("artist_uri", F.col("artist_name").alias("kept_name"))
    return spelled.join(kept, "artist_uri", "left").select("artist_uri", "spellings", "names",
                                                           "kept_name")


def album_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    ef = feeds.entry_feed(spark, base_dir)
    entries = maintain.folded_entries(ef)
    songs = maintain.merged_song_info(ef).select("track_uri", F.col("album_uri").alias("song_album_uri"))
    return (entries.where(F.col("track_uri").isNotNull() & F.col("album_uri").isNotNull())
                   .join(songs, "track_uri")
                   .where(F.col("song_album_uri").isNotNull()
                          & (F.col("album_uri") != F.col("song_album_uri")))
                   .select("playlist_id", "position", "track_uri",
                           F.col("album_uri").alias("entry_album_uri"), "song_album_uri"))


def track_attribute_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    songs = silver.build_song_info(feeds.entry_feed(spark, base_dir), per_batch=True)
    v = F.struct("batch", "song_name", "duration")
    per_track = songs.groupBy("track_uri").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(v, "batch").alias("f"), F.max_by(v, "batch").alias("l"))
    changed = ~F.col("f.song_name").eqNullSafe(F.col("l.song_name")) \
        | ~F.col("f.duration").eqNullSafe(F.col("l.duration"))
    return (per_track.where((F.col("n") >= 2) & changed)
                     .select("track_uri", F.col("f.batch").alias("first_batch"),
                             F.col("l.batch").alias("last_batch"),
                             F.col("f.song_name").alias("first_name"),
                             F.col("l.song_name").alias("last_name"),
                             F.col("f.duration").alias("first_duration"),
                             F.col("l.duration").alias("last_duration")))


def position_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    entries = maintain.folded_entries(feeds.entry_feed(spark, base_dir))
    p = F.col("position")
    stats = (entries.where(F.col("playlist_id").isNotNull() & p.isNotNull())
             .groupBy("playlist_id")
             .agg(F.count(F.lit(1)).alias("n"), F.min(p).alias("min_position"),
                  F.max(p).alias("max_position"),
                  F.count(F.when(p >= 0, 1)).alias("_in_range")))
    missing = F.greatest(F.col("max_position") + 1 - F.col("_in_range"), F.lit(0))
    return (stats.where((F.col("min_position") != 0) | (F.col("max_position") != F.col("n") - 1))
                 .select("playlist_id", "n", "min_position", "max_position",
                         missing.cast("long").alias("missing")))


# --- reference SQL ------------------------------------------------------------------------

VALIDATE_ENTRY_FEED_SQL = f"""
WITH r AS (
  SELECT batch, pid, pos, track_uri, track_name, album_uri, album_name, artist_uri, artist_name,
         duration_ms, COUNT(*) AS n FROM entry_feed GROUP BY ALL
), v AS (
  SELECT *, COUNT(*) OVER (PARTITION BY batch, pid, pos) AS variants,
         pid IN (SELECT pid FROM playlist_feed WHERE pid IS NOT NULL) AS known FROM r
), per AS (
  SELECT batch,
    SUM(CASE WHEN pid IS NULL OR pos IS NULL THEN n ELSE 0 END) AS null_key,
    SUM(CASE WHEN duration_ms IS NOT NULL AND NOT {Q.is_number('duration_ms')} THEN n ELSE 0 END) AS bad_duration,
    SUM(CASE WHEN duration_ms IS NULL THEN n ELSE 0 END) AS null_duration,
    SUM(CASE WHEN track_name IS NULL OR album_name IS NULL OR artist_name IS NULL THEN n ELSE 0 END) AS null_name,
    SUM(n - 1) AS exact_repeat,
    SUM(CASE WHEN pid IS NOT NULL AND pos IS NOT NULL AND variants > 1 THEN n ELSE 0 END) AS key_conflict,
    SUM(CASE WHEN pid IS NOT NULL AND NOT known THEN n ELSE 0 END) AS orphan
  FROM v GROUP BY batch
)
SELECT d.batch, u.rule, CAST(COALESCE(u.rows, 0) AS BIGINT) AS rows
FROM (SELECT DISTINCT batch FROM deliveries) d
CROSS JOIN (VALUES ('null_key'), ('bad_duration'), ('null_duration'), ('null_name'),
                   ('exact_repeat'), ('key_conflict'), ('orphan')) rl(rule)
LEFT JOIN (UNPIVOT per ON COLUMNS(* EXCLUDE batch) INTO NAME rule VALUE rows) u
  ON u.batch = d.batch AND u.rule = rl.rule
"""

VALIDATE_PLAYLIST_FEED_SQL = f"""
WITH r AS (
  SELECT batch, pid, name, description, collaborative, modified_at, num_followers, COUNT(*) AS n
  FROM playlist_feed GROUP BY ALL
), v AS (
  SELECT r.*, COUNT(*) OVER (PARTITION BY r.batch, r.pid) AS variants,
         r.pid IN (SELECT pid FROM entry_feed WHERE pid IS NOT NULL) AS has_entries,
         d.window_start
  FROM r LEFT JOIN deliveries d ON d.batch = r.batch
), per AS (
  SELECT batch,
    SUM(CASE WHEN pid IS NULL THEN n ELSE 0 END) AS null_key,
    SUM(CASE WHEN collaborative IS NOT NULL AND {Q.flag('collaborative')} IS NULL THEN n ELSE 0 END) AS bad_flag,
    SUM(CASE WHEN collaborative IS NULL THEN n ELSE 0 END) AS null_flag,
    SUM(n - 1) AS exact_repeat,
    SUM(CASE WHEN pid IS NOT NULL AND variants > 1 THEN n ELSE 0 END) AS key_conflict,
    SUM(CASE WHEN modified_at < window_start THEN n ELSE 0 END) AS late,
    SUM(CASE WHEN pid IS NOT NULL AND NOT has_entries THEN n ELSE 0 END) AS no_entries
  FROM v GROUP BY batch
)
SELECT d.batch, u.rule, CAST(COALESCE(u.rows, 0) AS BIGINT) AS rows
FROM (SELECT DISTINCT batch FROM deliveries) d
CROSS JOIN (VALUES ('null_key'), ('bad_flag'), ('null_flag'), ('exact_repeat'),
                   ('key_conflict'), ('late'), ('no_entries')) rl(rule)
LEFT JOIN (UNPIVOT per ON COLUMNS(* EXCLUDE batch) INTO NAME rule VALUE rows) u
  ON u.batch = d.batch AND u.rule = rl.rule
"""

QUARANTINE_ENTRIES_SQL = f"""
SELECT *, COUNT(*) AS count FROM (
  SELECT *, CASE WHEN pid IS NULL OR pos IS NULL THEN 'null_key'
                 WHEN duration_ms IS NOT NULL AND NOT {Q.is_number('duration_ms')} THEN 'bad_duration'
            END AS reason
  FROM entry_feed)
WHERE reason IS NOT NULL GROUP BY ALL
"""

CAST_DURATION_SQL = (f"SELECT duration_ms, {Q.duration('duration_ms')} AS duration, COUNT(*) AS rows "
                     "FROM entry_feed GROUP BY duration_ms")

CAST_COLLABORATIVE_SQL = (f"SELECT collaborative, {Q.flag('collaborative')} AS flag, COUNT(*) AS rows "
                          "FROM playlist_feed GROUP BY collaborative")

ENTRIES_BEFORE_PLAYLIST_SQL = """
SELECT e.pid, e.b AS first_entry_batch, p.b AS first_record_batch
FROM (SELECT pid, min(batch) AS b FROM entry_feed WHERE pid IS NOT NULL GROUP BY pid) e
JOIN (SELECT pid, min(batch) AS b FROM playlist_feed WHERE pid IS NOT NULL GROUP BY pid) p
  ON p.pid = e.pid
WHERE e.b < p.b
"""

ORPHANS_AND_EMPTY_PLAYLISTS_SQL = """
WITH p AS (SELECT pid, COUNT(*) AS n FROM playlist_feed WHERE pid IS NOT NULL GROUP BY pid),
e AS (SELECT pid, COUNT(*) AS n FROM entry_feed WHERE pid IS NOT NULL GROUP BY pid)
SELECT p.pid, 'empty' AS kind, p.n AS rows FROM p WHERE p.pid NOT IN (SELECT pid FROM e)
UNION ALL
SELECT e.pid, 'orphan', e.n FROM e WHERE e.pid NOT IN (SELECT pid FROM p)
"""

LATE_PLAYLIST_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT batch, pid, modified_at FROM playlist_feed
           WHERE pid IS NOT NULL AND modified_at IS NOT NULL),
h AS (SELECT r.batch, r.pid, r.modified_at,
             (SELECT max(x.modified_at) FROM r x WHERE x.pid = r.pid AND x.batch < r.batch) AS held_at
      FROM r)
SELECT batch, pid, modified_at, held_at,
       CAST(floor((epoch_us(held_at) - epoch_us(modified_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM h WHERE held_at IS NOT NULL AND modified_at < held_at
"""

FIX_TARGETS_MISSING_SQL = """
SELECT f.fix_id, f.playlist_id, f.after_batch,
       (SELECT min(batch) FROM playlist_feed p WHERE p.pid = f.playlist_id) AS first_batch
FROM playlist_fixes f
WHERE NOT EXISTS (SELECT 1 FROM playlist_feed p WHERE p.pid = f.playlist_id AND p.batch <= f.after_batch)
"""

DURATION_OUTLIERS_SQL = f"""
SELECT batch, track_uri, duration,
       CASE WHEN duration < 30000 THEN 'too_short' ELSE 'too_long' END AS reason
FROM ({Q.silver_songs('true')})
WHERE duration IS NOT NULL AND (duration < 30000 OR duration > 1800000)
"""

COLLABORATIVE_SHARE_SQL = f"""
WITH p AS ({Q.silver_playlists('true')}),
c AS (SELECT batch, COUNT(*) FILTER (WHERE collaborative) AS t,
             COUNT(*) FILTER (WHERE NOT collaborative) AS f,
             COUNT(*) FILTER (WHERE collaborative IS NULL) AS u
      FROM p WHERE playlist_id IS NOT NULL GROUP BY batch)
SELECT d.batch, COALESCE(t, 0) AS true_count, COALESCE(f, 0) AS false_count,
       COALESCE(u, 0) AS unknown_count,
       CASE WHEN COALESCE(t, 0) + COALESCE(f, 0) > 0
            THEN COALESCE(t, 0) / (COALESCE(t, 0) + COALESCE(f, 0)) END AS share_true
FROM (SELECT DISTINCT batch FROM deliveries) d LEFT JOIN c ON c.batch = d.batch
"""

ARTIST_NAME_CONFLICTS_SQL = f"""
WITH n AS (SELECT DISTINCT artist_uri, artist_name FROM entry_feed
           WHERE artist_uri IS NOT NULL AND artist_name IS NOT NULL),
s AS (SELECT artist_uri, COUNT(*) AS spellings, list_sort(list(artist_name)) AS names
      FROM n GROUP BY artist_uri HAVING COUNT(*) >= 2),
k AS ({Q.merged_dim(Q.silver_artists('true'), 'artist_uri')})
SELECT s.artist_uri, s.spellings, s.names, k.artist_name AS kept_name
FROM s LEFT JOIN k ON k.artist_uri = s.artist_uri
"""

ALBUM_CONFLICTS_SQL = f"""
WITH e AS ({Q.folded_entries('true')}),
s AS ({Q.merged_dim(Q.silver_songs('true'), 'track_uri')})
SELECT e.playlist_id, e.position, e.track_uri, e.album_uri AS entry_album_uri,
       s.album_uri AS song_album_uri
FROM e JOIN s ON s.track_uri = e.track_uri
WHERE e.album_uri IS NOT NULL AND s.album_uri IS NOT NULL AND e.album_uri <> s.album_uri
"""

TRACK_ATTRIBUTE_DRIFT_SQL = f"""
WITH s AS ({Q.silver_songs('true')}),
fl AS (SELECT track_uri, COUNT(*) AS n, min(batch) AS fb, max(batch) AS lb FROM s GROUP BY track_uri)
SELECT fl.track_uri, fl.fb AS first_batch, fl.lb AS last_batch, a.song_name AS first_name,
       b.song_name AS last_name, a.duration AS first_duration, b.duration AS last_duration
FROM fl JOIN s a ON a.track_uri = fl.track_uri AND a.batch = fl.fb
JOIN s b ON b.track_uri = fl.track_uri AND b.batch = fl.lb
WHERE fl.n >= 2 AND (a.song_name IS DISTINCT FROM b.song_name OR a.duration IS DISTINCT FROM b.duration)
"""

POSITION_GAPS_SQL = f"""
WITH e AS ({Q.folded_entries('true')}),
s AS (SELECT playlist_id, COUNT(*) AS n, min(position) AS mn, max(position) AS mx,
             COUNT(*) FILTER (WHERE position >= 0) AS inr
      FROM e WHERE playlist_id IS NOT NULL AND position IS NOT NULL GROUP BY playlist_id)
SELECT playlist_id, n, mn AS min_position, mx AS max_position,
       CAST(greatest(mx + 1 - inr, 0) AS BIGINT) AS missing
FROM s WHERE mn <> 0 OR mx <> n - 1
"""

FIX_OUTCOMES_SQL = f"""
WITH d AS ({Q.silver_playlists('batch <= 3')}),
f AS (SELECT *, after_batch >= (SELECT min(batch) FROM d WHERE d.playlist_id = playlist_fixes.playlist_id) AS present
      FROM playlist_fixes WHERE after_batch BETWEEN 1 AND 3),
e AS (SELECT playlist_id, batch AS step, 0 AS fix_id, playlist_name IS NOT NULL AS n, collaborative IS NOT NULL AS c FROM d
      UNION ALL SELECT playlist_id, after_batch, fix_id, playlist_name IS NOT NULL, collaborative IS NOT NULL FROM f WHERE present),
w AS (SELECT fix_id, playlist_id, after_batch, present, 'playlist_name' AS column_name FROM f WHERE playlist_name IS NOT NULL
      UNION ALL SELECT fix_id, playlist_id, after_batch, present, 'collaborative' FROM f WHERE collaborative IS NOT NULL),
r AS (SELECT w.*, (SELECT min((e.step, e.fix_id)) FROM e WHERE e.playlist_id = w.playlist_id AND (e.step, e.fix_id) > (w.after_batch, w.fix_id)
                   AND CASE w.column_name WHEN 'playlist_name' THEN e.n ELSE e.c END) AS later FROM w)
SELECT fix_id, column_name,
       CASE WHEN present IS NOT TRUE THEN 'no_playlist' WHEN later IS NULL THEN 'in_force'
            WHEN later[2] = 0 THEN 'replaced_by_delivery' ELSE 'replaced_by_fix' END AS outcome,
       CASE WHEN present THEN later[1] END AS replaced_in
FROM r
"""
