"""Silver tables: one delivery conformed into the lake's canonical tables.

Every builder takes the rows of one delivery (or several, with their
``batch``) and returns a key-unique table. De-duplication is repeatable:
among rows repeating a key, the first by the other columns (ascending by
code point, NULLs last) is kept, so replays and re-orderings give the same
rows.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions.conform import duration_from_text, flag_from_text
from strata.operators import merge, repeats
from strata.operators.dedup import first_by_order
from strata.plans import sqltext as Q
from strata.sources import feeds


# --- builders (DataFrame -> DataFrame) ---------------------------------------

def reduce_playlists(feed: DataFrame, per_batch: bool = False) -> DataFrame:
    """One playlist record per pid (per batch and pid with ``per_batch``)."""
    keys = ["batch", "pid"] if per_batch else ["pid"]
    return first_by_order(feed, keys, S.PLAYLIST_ATTRS)


def reduce_entries(feed: DataFrame, per_batch: bool = False) -> DataFrame:
    """One entry per (pid, pos) (per batch too with ``per_batch``).

    The de-duplication shuffles on its whole key after a partial top-1 per
    input partition, so a playlist with a large share of the rows (or the
    rows without a pid) spreads over many tasks instead of one. A fold by
    (playlist_id, position) reuses that partitioning; per-playlist
    aggregates combine map-side before their own, much smaller, exchange."""
    keys = ["batch", "pid", "pos"] if per_batch else ["pid", "pos"]
    return first_by_order(feed, keys, S.ENTRY_ATTRS)


def conform_playlists(reduced: DataFrame, keep_batch: bool = False) -> DataFrame:
    cols = [F.col("pid").alias("playlist_id"), F.col("name").alias("playlist_name"),
            F.col("description"), flag_from_text("collaborative").alias("collaborative")]
    return reduced.select(*(["batch"] if keep_batch else []), *cols)


def conform_entries(reduced: DataFrame, wide: bool = False, keep_batch: bool = False) -> DataFrame:
    cols = [F.col("pid").alias("playlist_id"), F.col("pos").alias("position"),
            F.col("track_uri"), F.col("artist_uri")]
    if wide:
        cols.append(F.col("artist_name"))
    cols.append(F.col("album_uri"))
    if wide:
        cols.append(F.col("album_name"))
    cols.append(duration_from_text("duration_ms").alias("duration"))
    return reduced.select(*(["batch"] if keep_batch else []), *cols)


def build_playlist_info(playlists: DataFrame, per_batch: bool = False) -> DataFrame:
    """Silver playlist attributes: one row per playlist id, flag conformed."""
    return conform_playlists(reduce_playlists(playlists, per_batch), keep_batch=per_batch)


def build_playlist_tracks(entries: DataFrame, wide: bool = False,
                          per_batch: bool = False) -> DataFrame:
    """Silver fact table: one row per (playlist, position), duration conformed.
    ``wide`` carries the entry's own artist and album names along."""
    return conform_entries(reduce_entries(entries, per_batch), wide=wide, keep_batch=per_batch)


def build_playlist_tracks_in_place(entries: DataFrame, wide: bool = False,
                                   reduce: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The same rows as ``build_playlist_tracks`` gives, or ``reduce`` for entries of several deliveries. Only entries that
    may share their playlist and position with another are moved."""
    shared, alone = repeats.split(entries, repeats.repeated_keys([entries.select("pid", "pos")]), "pid", "pos")
    reduced = reduce(shared) if reduce else build_playlist_tracks(shared, wide=wide)
    return reduced.unionByName(conform_entries(alone, wide=wide))


def merge_playlist_tracks(current: DataFrame, entries: DataFrame, wide: bool = False,
                          reduce: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The silver fact table after a delivery of ``entries``: an upsert by playlist and position. Stored rows and entries
    that have their key to themselves aren't moved. The others are dealt out by it once. Entries of several deliveries
    need a ``reduce`` that folds them to one row per key."""
    keys = ["playlist_id", "position"]
    stored_whole = F.col("playlist_id").isNotNull() & F.col("position").isNotNull()
    whole = F.col("pid").isNotNull() & F.col("pos").isNotNull()
    repeated = repeats.repeated_keys([current.select(*keys), entries.select("pid", "pos")])
    old, kept = repeats.split(current.where(stored_whole), repeated, *keys)
    new, added = repeats.split(entries.where(whole), repeated, "pid", "pos")
    reduced = reduce(new) if reduce else build_playlist_tracks(new.repartition("pid", "pos"), wide=wide)
    rest = reduce(entries.where(~whole)) if reduce else build_playlist_tracks(entries.where(~whole), wide=wide)
    parts = [kept, conform_entries(added, wide=wide), merge.upsert(old, reduced, keys, strategy="placed"),
             merge.upsert(current.where(~stored_whole), rest, keys)]
    return functools.reduce(DataFrame.unionByName, parts).select(*current.columns)


DEDUPE_MODES = ("key", "rows", "none")


def _grain(cand: DataFrame, dedupe: str) -> DataFrame | None:
    """The ``rows`` grain keeps distinct rows, ``none`` every entry's row;
    ``key`` (returned as None here) is one row per key."""
    if dedupe not in DEDUPE_MODES:
        raise ValueError(f"dedupe must be one of {DEDUPE_MODES}")
    if dedupe == "none":
        return cand
    if dedupe == "rows":
        return cand.distinct()
    return None


def build_song_info(entries: DataFrame, per_batch: bool = False, dedupe: str = "key") -> DataFrame:
    """Song dimension: one row per track_uri (per batch too with ``per_batch``);
    the smallest (title, length, album, artist) wins. ``dedupe='rows'`` or
    ``'none'`` keep repeated rows, the grain of a first load that copied
    every entry's song fields."""
    keys = ["batch", "track_uri"] if per_batch else ["track_uri"]
    cand = entries.where(F.col("track_uri").isNotNull()).select(
        "batch", "track_uri", F.col("track_name").alias("song_name"),
        duration_from_text("duration_ms").alias("duration"), "album_uri", "artist_uri")
    cols = [*(["batch"] if per_batch else []),
            "track_uri", "song_name", "duration", "album_uri", "artist_uri"]
    out = _grain(cand.select(*cols), dedupe)
    if out is None:
        out = first_by_order(cand, keys, ["song_name", "duration", "album_uri", "artist_uri"])
    return out.select(*cols)


def build_album_info(entries: DataFrame, per_batch: bool = False, dedupe: str = "key") -> DataFrame:
    """Album dimension: one row per album_uri with a representative track and
    artist; ``dedupe='rows'`` gives the album-to-track bridge grain."""
    keys = ["batch", "album_uri"] if per_batch else ["album_uri"]
    cand = entries.where(F.col("album_uri").isNotNull()).select(
        "batch", "album_uri", "album_name", "track_uri", "artist_uri")
    cols = [*(["batch"] if per_batch else []), "album_uri", "album_name", "track_uri", "artist_uri"]
    out = _grain(cand.select(*cols), dedupe)
    if out is None:
        out = first_by_order(cand, keys, ["album_name", "track_uri", "artist_uri"])
    return out.select(*cols)


def build_album_track_bridge(entries: DataFrame) -> DataFrame:
    """Distinct (album_name, album_uri, track_uri, artist_uri): the album table
    at the first load's grain. NULLs compare equal."""
    return entries.select("album_name", "album_uri", "track_uri", "artist_uri").distinct()


def build_artist_info(entries: DataFrame, per_batch: bool = False, dedupe: str = "key") -> DataFrame:
    """Artist dimension: one row per artist_uri with its smallest delivered
    name. ``min`` is combined map-side, so a hot artist costs one row per
    partition in the shuffle. ``dedupe='rows'``/``'none'`` keep spellings."""
    keys = ["batch", "artist_uri"] if per_batch else ["artist_uri"]
    cand = entries.where(F.col("artist_uri").isNotNull())
    out = _grain(cand.select(*(["batch"] if per_batch else []), "artist_name", "artist_uri"), dedupe)
    if out is not None:
        return out.select(*(["batch"] if per_batch else []), "artist_uri", "artist_name")
    return cand.groupBy(*keys).agg(F.min("artist_name").alias("artist_name"))


def build_silver(playlists: DataFrame, entries: DataFrame) -> dict[str, DataFrame]:
    """All five silver tables of one delivery."""
    return {
        "song_info": build_song_info(entries),
        "album_info": build_album_info(entries),
        "artist_info": build_artist_info(entries),
        "playlist_info": build_playlist_info(playlists),
        "playlist_tracks": build_playlist_tracks_in_place(entries),
    }


# --- queries over the input tables (spark, base_dir) ---------------------------

def silver_playlist_info(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    return build_playlist_info(feeds.delivery(feeds.playlist_feed(spark, base_dir), d))


def silver_playlist_tracks(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    return build_playlist_tracks(feeds.delivery(feeds.entry_feed(spark, base_dir), d))


def silver_playlist_tracks_wide(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    return build_playlist_tracks(feeds.delivery(feeds.entry_feed(spark, base_dir), d), wide=True)


def silver_song_info(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    return build_song_info(feeds.delivery(feeds.entry_feed(spark, base_dir), d))


def silver_album_info(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    return build_album_info(feeds.delivery(feeds.entry_feed(spark, base_dir), d))


def silver_album_track_bridge(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    return build_album_track_bridge(feeds.delivery(feeds.entry_feed(spark, base_dir), d))


def silver_artist_info(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    return build_artist_info(feeds.delivery(feeds.entry_feed(spark, base_dir), d))


# --- reference SQL (delivery 1) ------------------------------------------------

SILVER_PLAYLIST_INFO_SQL = (
    "SELECT playlist_id, playlist_name, description, collaborative FROM ("
    + Q.silver_playlists("batch = 1") + ")")

SILVER_PLAYLIST_TRACKS_SQL = (
    "SELECT playlist_id, position, track_uri, artist_uri, album_uri, duration FROM ("
    + Q.silver_entries("batch = 1") + ")")

SILVER_PLAYLIST_TRACKS_WIDE_SQL = (
    "SELECT playlist_id, position, track_uri, artist_uri, artist_name, album_uri, album_name, "
    "duration FROM (" + Q.silver_entries("batch = 1") + ")")

SILVER_SONG_INFO_SQL = (
    "SELECT track_uri, song_name, duration, album_uri, artist_uri FROM ("
    + Q.silver_songs("batch = 1") + ")")

SILVER_ALBUM_INFO_SQL = (
    "SELECT album_uri, album_name, track_uri, artist_uri FROM ("
    + Q.silver_albums("batch = 1") + ")")

SILVER_ALBUM_TRACK_BRIDGE_SQL = (
    "SELECT DISTINCT album_name, album_uri, track_uri, artist_uri FROM entry_feed WHERE batch = 1")

SILVER_ARTIST_INFO_SQL = (
    "SELECT artist_uri, artist_name FROM (" + Q.silver_artists("batch = 1") + ")")
