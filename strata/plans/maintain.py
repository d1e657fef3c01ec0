"""Keeping silver current across deliveries and corrections.

A delivery upserts column by column (a non-NULL value replaces the stored
one); a correction patches only playlists already present; dimensions keep
the row of the earliest delivery holding the key. Folding many deliveries
is one ``groupBy`` with ``max_by`` per column, which equals applying the
deliveries one after another but costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.conform import flag_from_text
from strata.operators import merge
from strata.operators.dedup import dedup_by_key, distinct_with_count, first_by_order
from strata.plans import silver
from strata.plans import sqltext as Q
from strata.sources import feeds

PLAYLIST_COLUMNS = ["playlist_name", "description", "collaborative"]
ENTRY_COLUMNS = ["track_uri", "artist_uri", "album_uri", "duration"]
WIDE_ENTRY_COLUMNS = ["track_uri", "artist_uri", "artist_name", "album_uri", "album_name",
                      "duration"]


# --- builders ---------------------------------------------------------------------

def playlists_per_batch(playlist_feed: DataFrame) -> DataFrame:
    """Silver playlist rows of every delivery, one per (batch, playlist_id)."""
    return silver.build_playlist_info(playlist_feed, per_batch=True)


def entries_per_batch(entry_feed: DataFrame, wide: bool = False) -> DataFrame:
    """Silver entry rows of every delivery, one per (batch, playlist_id, position)."""
    return silver.build_playlist_tracks(entry_feed, wide=wide, per_batch=True)


def fold_playlists(per_batch: DataFrame) -> DataFrame:
    """Per playlist and column, the value of the latest delivery where it is set."""
    return merge.fold_batches(per_batch, ["playlist_id"], PLAYLIST_COLUMNS)


def fold_entries(per_batch: DataFrame, wide: bool = False) -> DataFrame:
    cols = WIDE_ENTRY_COLUMNS if wide else ENTRY_COLUMNS
    return merge.fold_batches(per_batch, ["playlist_id", "position"], cols)


def folded_entries(entry_feed: DataFrame) -> DataFrame:
    """The state after all deliveries of ``entry_feed``, one row per (playlist_id, position).

    Rows are dealt out by playlist and position first, so that they move once for both reducing each
    delivery and folding them. Rows without one of the two may be many of one key; they are reduced where they
    are read, before they move."""
    whole = F.col("pid").isNotNull() & F.col("pos").isNotNull()
    placed = fold_entries(entries_per_batch(entry_feed.where(whole).repartition("pid", "pos")))
    return placed.unionByName(fold_entries(entries_per_batch(entry_feed.where(~whole))))


def applicable_fixes(per_batch: DataFrame, fixes: DataFrame, last_fix_step: int) -> DataFrame:
    """Corrections due by ``last_fix_step`` whose playlist was delivered no
    later than the correction's step (a correction never inserts a key)."""
    first_seen = (per_batch.where(F.col("playlist_id").isNotNull())
                  .groupBy("playlist_id").agg(F.min("batch").alias("first_batch")))
    due = fixes.where(F.col("after_batch") <= F.lit(last_fix_step))
    return (due.join(first_seen, "playlist_id", "inner")
               .where(F.col("first_batch") <= F.col("after_batch")))


def state_with_fixes(per_batch: DataFrame, fixes: DataFrame, last_fix_step: int) -> DataFrame:
    """The playlist table after deliveries and corrections in recorded order:
    delivery b, then corrections with after_batch b in fix_id order, for each b.
    Expressed as one fold over ordered events: a delivery row is ordered at
    (b, 0, 0), a correction at (after_batch, 1, fix_id); per column the latest
    non-NULL event wins, which is exactly the sequential application."""
    deliveries = per_batch.select(
        "playlist_id", *PLAYLIST_COLUMNS,
        F.struct(F.col("batch").cast("long").alias("step"), F.lit(0).alias("kind"),
                 F.lit(0).cast("long").alias("seq")).alias("event"))
    fx = applicable_fixes(per_batch, fixes, last_fix_step).select(
        "playlist_id", "playlist_name", F.lit(None).cast("string").alias("description"),
        "collaborative",
        F.struct(F.col("after_batch").cast("long").alias("step"), F.lit(1).alias("kind"),
                 F.col("fix_id").alias("seq")).alias("event"))
    return merge.fold_batches(deliveries.unionByName(fx), ["playlist_id"], PLAYLIST_COLUMNS,
                              order="event")


def merge_dimension(per_batch: DataFrame, key: str, prefer: str = "existing") -> DataFrame:
    """One row per key: the row of the earliest delivery holding it
    (``prefer='existing'``) or of the latest (``'incoming'``), from a table
    already reduced to one row per (batch, key)."""
    return first_by_order(per_batch, [key], [_batch_order(prefer)]).drop("batch")


def _batch_order(prefer: str):
    if prefer not in ("existing", "incoming"):
        raise ValueError("prefer must be 'existing' or 'incoming'")
    return F.col("batch").asc() if prefer == "existing" else F.col("batch").desc()


def _earliest_then_smallest(cand: DataFrame, key: str, attrs: list[str], prefer: str) -> DataFrame:
    """The dimension row of the earliest (or latest) delivery holding each
    key, ties inside that delivery broken by the attributes ascending, NULLs
    last. One ordered pick per key, so one shuffle, reduced map-side."""
    return first_by_order(cand, [key], [_batch_order(prefer), *attrs]).drop("batch")


def merged_song_info(entry_feed: DataFrame, prefer: str = "existing") -> DataFrame:
    cand = silver.build_song_info(entry_feed, per_batch=True, dedupe="none")
    return _earliest_then_smallest(cand, "track_uri",
                                   ["song_name", "duration", "album_uri", "artist_uri"], prefer)


def merged_album_info(entry_feed: DataFrame, prefer: str = "existing") -> DataFrame:
    cand = silver.build_album_info(entry_feed, per_batch=True, dedupe="none")
    return _earliest_then_smallest(cand, "album_uri", ["album_name", "track_uri", "artist_uri"],
                                   prefer)


def merged_artist_info(entry_feed: DataFrame, prefer: str = "existing") -> DataFrame:
    """The smallest non-NULL name delivered in the earliest (or latest)
    delivery holding the artist; NULL only when that delivery has no name."""
    cand = silver.build_artist_info(entry_feed, per_batch=True, dedupe="none")
    return _earliest_then_smallest(cand, "artist_uri", ["artist_name"], prefer)


def versions(per_batch: DataFrame) -> DataFrame:
    """Attribute versions of each playlist across deliveries (a type-2 history).

    The state after delivery b is, per column, the latest non-NULL value
    through b. It can only change at a delivery holding a record of the
    playlist, so a running ``last(ignorenulls)`` over those records gives
    every state, and a version starts wherever the state differs from the
    previous one. One shuffle by playlist_id, however many deliveries."""
    w = Window.partitionBy("playlist_id").orderBy("batch")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_batch.where(F.col("playlist_id").isNotNull()).select(
        "playlist_id", "batch",
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in PLAYLIST_COLUMNS])
    attrs = F.struct(*PLAYLIST_COLUMNS)
    changed = (states.withColumn("_prev", F.lag(attrs).over(w))
                     .where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(attrs)))
    return (changed.withColumn("valid_to", F.lead("batch").over(w))
                   .select("playlist_id", F.col("batch").cast("int").alias("valid_from"),
                           F.col("valid_to").cast("int").alias("valid_to"),
                           F.col("valid_to").isNull().alias("is_current"), *PLAYLIST_COLUMNS))


# --- queries ------------------------------------------------------------------------

def dedup_entries_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_by_key(feeds.entry_feed(spark, base_dir), ["batch", "pid", "pos"])


def distinct_entry_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearly all entries differ, so counting them before they move would fill the memory for nothing: they are dealt
    out by playlist and position first. Rows without one of the two are counted where they are read."""
    feed = feeds.entry_feed(spark, base_dir)
    whole = F.col("pid").isNotNull() & F.col("pos").isNotNull()
    placed = distinct_with_count(feed.where(whole).repartition("pid", "pos"), "copies")
    return placed.unionByName(distinct_with_count(feed.where(~whole), "copies"))


def stack_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playlist records of all deliveries and the corrections in one table,
    matched by column name; a column one side lacks is NULL."""
    records = feeds.playlist_feed(spark, base_dir).select(
        F.lit("delivery").alias("source"), "batch", F.col("pid").alias("playlist_id"),
        F.col("name").alias("playlist_name"), "description",
        flag_from_text("collaborative").alias("collaborative"))
    fixes = feeds.playlist_fixes(spark, base_dir).select(
        F.lit("fix").alias("source"), F.col("after_batch").alias("batch"), "playlist_id",
        "playlist_name", "collaborative")
    return records.unionByName(fixes, allowMissingColumns=True).select(
        "source", "batch", "playlist_id", "playlist_name", "description", "collaborative")


def insert_missing_playlists(spark: SparkSession, base_dir: str, base_d: int = 1,
                             incoming_d: int = 2) -> DataFrame:
    base = silver.silver_playlist_info(spark, base_dir, base_d)
    incoming = silver.silver_playlist_info(spark, base_dir, incoming_d)
    return merge.insert_missing(base, incoming, ["playlist_id"])


def merge_song_dim(spark: SparkSession, base_dir: str, prefer: str = "existing") -> DataFrame:
    return merged_song_info(feeds.entry_feed(spark, base_dir), prefer)


def merge_album_dim(spark: SparkSession, base_dir: str, prefer: str = "existing") -> DataFrame:
    return merged_album_info(feeds.entry_feed(spark, base_dir), prefer)


def merge_artist_dim(spark: SparkSession, base_dir: str, prefer: str = "existing") -> DataFrame:
    return merged_artist_info(feeds.entry_feed(spark, base_dir), prefer)


def patch_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    base = silver.silver_playlist_info(spark, base_dir, 1)
    fixes = feeds.playlist_fixes(spark, base_dir)
    return merge.patch_rows(base, fixes, ["playlist_id"], ["playlist_name", "collaborative"])


def upsert_entries(spark: SparkSession, base_dir: str, old_d: int = 1, new_d: int = 2) -> DataFrame:
    old = silver.silver_playlist_tracks(spark, base_dir, old_d)
    new = silver.silver_playlist_tracks(spark, base_dir, new_d)
    return merge.upsert(old, new, ["playlist_id", "position"])


def upsert_playlists(spark: SparkSession, base_dir: str, old_d: int = 1,
                     new_d: int = 2) -> DataFrame:
    old = silver.silver_playlist_info(spark, base_dir, old_d)
    new = silver.silver_playlist_info(spark, base_dir, new_d)
    return merge.upsert(old, new, ["playlist_id"])


def fold_playlist_deliveries(spark: SparkSession, base_dir: str, b: int = 3) -> DataFrame:
    feed = feeds.playlist_feed(spark, base_dir).where(F.col("batch") <= b)
    return fold_playlists(playlists_per_batch(feed))


def fold_entry_deliveries(spark: SparkSession, base_dir: str, b: int = 3) -> DataFrame:
    feed = feeds.entry_feed(spark, base_dir).where(F.col("batch") <= b)
    return folded_entries(feed)


def playlist_state_with_fixes(spark: SparkSession, base_dir: str, through: int = 3) -> DataFrame:
    feed = feeds.playlist_feed(spark, base_dir).where(F.col("batch") <= through)
    return state_with_fixes(playlists_per_batch(feed), feeds.playlist_fixes(spark, base_dir),
                            through)


def playlist_as_of_delivery(spark: SparkSession, base_dir: str, b: int = 2) -> DataFrame:
    """The playlist table right after delivery b was merged, before the
    corrections entered after it."""
    feed = feeds.playlist_feed(spark, base_dir).where(F.col("batch") <= b)
    return state_with_fixes(playlists_per_batch(feed), feeds.playlist_fixes(spark, base_dir),
                            b - 1)


def rename_playlist(spark: SparkSession, base_dir: str, p: int | None = None,
                    s: str = "Updated Playlist Name") -> DataFrame:
    """Set one playlist's name in the folded table through delivery 2. The
    default playlist is the smallest delivered id."""
    table = fold_playlist_deliveries(spark, base_dir, 2)
    if p is None:
        target = feeds.playlist_feed(spark, base_dir).agg(F.min("pid").alias("p"))
        # One aggregated row: an equi-join against it is a broadcast of one row.
        marked = table.join(F.broadcast(target), F.col("playlist_id") == F.col("p"), "left")
        return merge.update_where(marked, F.col("p").isNotNull(),
                                  {"playlist_name": F.lit(s)}).drop("p")
    return merge.update_where(table, F.col("playlist_id") == F.lit(p), {"playlist_name": s})


def playlist_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return versions(playlists_per_batch(feeds.playlist_feed(spark, base_dir)))


# --- reference SQL ----------------------------------------------------------------

DEDUP_ENTRIES_BY_KEY_SQL = Q.reduced_entries("true")

DISTINCT_ENTRY_ROWS_SQL = """
SELECT batch, pid, pos, track_uri, track_name, album_uri, album_name, artist_uri, artist_name,
       duration_ms, COUNT(*) AS copies
FROM entry_feed
GROUP BY ALL
"""

STACK_DELIVERIES_SQL = (
    "SELECT 'delivery' AS source, batch, pid AS playlist_id, name AS playlist_name, description, "
    f"{Q.flag('collaborative')} AS collaborative FROM playlist_feed "
    "UNION ALL SELECT 'fix', after_batch, playlist_id, playlist_name, NULL, collaborative "
    "FROM playlist_fixes")

INSERT_MISSING_PLAYLISTS_SQL = f"""
WITH b AS ({Q.silver_playlists('batch = 1')}), n AS ({Q.silver_playlists('batch = 2')})
SELECT playlist_id, playlist_name, description, collaborative FROM b
UNION ALL
SELECT playlist_id, playlist_name, description, collaborative FROM n
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.playlist_id IS NOT DISTINCT FROM n.playlist_id)
"""

MERGE_SONG_DIM_SQL = Q.merged_dim(Q.silver_songs("true"), "track_uri")
MERGE_ALBUM_DIM_SQL = Q.merged_dim(Q.silver_albums("true"), "album_uri")
MERGE_ARTIST_DIM_SQL = Q.merged_dim(Q.silver_artists("true"), "artist_uri")


def apply_fixes_sql(base: str, fixes_where: str) -> str:
    """Playlists of ``base`` with the due corrections applied (latest non-NULL wins)."""
    return f"""
SELECT b.playlist_id,
       COALESCE(f.playlist_name, b.playlist_name) AS playlist_name,
       b.description,
       COALESCE(f.collaborative, b.collaborative) AS collaborative
FROM ({base}) b
LEFT JOIN (
  SELECT playlist_id,
         arg_max(playlist_name, fix_id) FILTER (WHERE playlist_name IS NOT NULL) AS playlist_name,
         arg_max(collaborative, fix_id) FILTER (WHERE collaborative IS NOT NULL) AS collaborative
  FROM playlist_fixes WHERE {fixes_where} GROUP BY playlist_id) f
ON f.playlist_id = b.playlist_id
"""


PATCH_PLAYLISTS_SQL = apply_fixes_sql(Q.silver_playlists("batch = 1"), "true")


def _upsert_sql(old: str, new: str, keys: list[str], cols: list[str]) -> str:
    on = " AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in keys)
    sel = ", ".join([f"COALESCE(n.{k}, o.{k}) AS {k}" for k in keys]
                    + [f"COALESCE(n.{c}, o.{c}) AS {c}" for c in cols])
    return f"SELECT {sel} FROM ({old}) o FULL OUTER JOIN ({new}) n ON {on}"


UPSERT_ENTRIES_SQL = _upsert_sql(Q.silver_entries("batch = 1"), Q.silver_entries("batch = 2"),
                                 ["playlist_id", "position"], ENTRY_COLUMNS)

UPSERT_PLAYLISTS_SQL = _upsert_sql(Q.silver_playlists("batch = 1"), Q.silver_playlists("batch = 2"),
                                   ["playlist_id"], PLAYLIST_COLUMNS)

FOLD_PLAYLIST_DELIVERIES_SQL = Q.folded_playlists("batch <= 3")

FOLD_ENTRY_DELIVERIES_SQL = Q.folded_entries("batch <= 3")


def state_with_fixes_sql(through: int, last_fix_step: int) -> str:
    """Deliveries through ``through`` and corrections due by ``last_fix_step``,
    each correction applied only to a playlist delivered by its step."""
    return f"""
WITH d AS ({Q.silver_playlists(f'batch <= {through}')}),
first_seen AS (SELECT playlist_id, min(batch) AS first_batch FROM d
               WHERE playlist_id IS NOT NULL GROUP BY playlist_id),
ev AS (
  SELECT playlist_id, playlist_name, description, collaborative,
         batch AS step, 0 AS kind, 0 AS seq FROM d
  UNION ALL
  SELECT f.playlist_id, f.playlist_name, NULL, f.collaborative, f.after_batch, 1, f.fix_id
  FROM playlist_fixes f JOIN first_seen s ON s.playlist_id = f.playlist_id
  WHERE f.after_batch <= {last_fix_step} AND s.first_batch <= f.after_batch)
SELECT playlist_id,
  arg_max(playlist_name, (step, kind, seq)) FILTER (WHERE playlist_name IS NOT NULL) AS playlist_name,
  arg_max(description, (step, kind, seq)) FILTER (WHERE description IS NOT NULL) AS description,
  arg_max(collaborative, (step, kind, seq)) FILTER (WHERE collaborative IS NOT NULL) AS collaborative
FROM ev GROUP BY playlist_id
"""


PLAYLIST_STATE_WITH_FIXES_SQL = state_with_fixes_sql(3, 3)

PLAYLIST_AS_OF_DELIVERY_SQL = state_with_fixes_sql(2, 1)

RENAME_PLAYLIST_SQL = f"""
WITH t AS ({Q.folded_playlists('batch <= 2')})
SELECT playlist_id,
       CASE WHEN playlist_id = (SELECT min(pid) FROM playlist_feed) THEN 'Updated Playlist Name'
            ELSE playlist_name END AS playlist_name,
       description, collaborative
FROM t
"""

PLAYLIST_HISTORY_SQL = f"""
WITH s AS (
  SELECT b.batch AS valid_from, f.* FROM (SELECT DISTINCT batch FROM deliveries) b,
  LATERAL (SELECT playlist_id,
    arg_max(playlist_name, batch) FILTER (WHERE playlist_name IS NOT NULL) AS playlist_name,
    arg_max(description, batch) FILTER (WHERE description IS NOT NULL) AS description,
    arg_max(collaborative, batch) FILTER (WHERE collaborative IS NOT NULL) AS collaborative
    FROM ({Q.silver_playlists('true')}) x WHERE x.batch <= b.batch GROUP BY playlist_id) f
), c AS (
  SELECT *, lag((playlist_name, description, collaborative)) OVER w AS prev,
         row_number() OVER w AS rn
  FROM s WHERE playlist_id IS NOT NULL
  WINDOW w AS (PARTITION BY playlist_id ORDER BY valid_from)
), v AS (
  SELECT * FROM c WHERE rn = 1
     OR prev IS DISTINCT FROM (playlist_name, description, collaborative)
)
SELECT playlist_id, CAST(valid_from AS INTEGER) AS valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY playlist_id ORDER BY valid_from) AS INTEGER) AS valid_to,
       lead(valid_from) OVER (PARTITION BY playlist_id ORDER BY valid_from) IS NULL AS is_current,
       playlist_name, description, collaborative
FROM v
"""
