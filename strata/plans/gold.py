"""Gold tables: the playlist summary and the readable track listing.

The summary aggregates the fact table before joining the playlist
attributes, so the join sees one row per playlist. The listing joins the
fact table to key-unique dimensions, so it has exactly one row per entry
however often a song is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import silver
from strata.plans import sqltext as Q
from strata.sources import feeds

SUMMARY_COLUMNS = ["playlist_id", "playlist_name", "description", "collaborative",
                   "number_of_tracks", "number_of_artists", "number_of_albums",
                   "total_duration"]


def playlist_measures(tracks: DataFrame, count_repeats: bool = False) -> DataFrame:
    """Per non-NULL playlist id: tracks (distinct, or entries with a song when
    ``count_repeats``), distinct artists and albums, and total duration."""
    n_tracks = F.count("track_uri") if count_repeats else F.count_distinct("track_uri")
    return (tracks.where(F.col("playlist_id").isNotNull())
                  .groupBy("playlist_id")
                  .agg(n_tracks.alias("number_of_tracks"),
                       F.count_distinct("artist_uri").alias("number_of_artists"),
                       F.count_distinct("album_uri").alias("number_of_albums"),
                       F.sum("duration").alias("total_duration")))


def build_gold_playlist_info(playlist_info: DataFrame, playlist_tracks: DataFrame,
                             count_repeats: bool = False) -> DataFrame:
    """Playlist summary: measures joined to attributes; playlists without
    entries and entries without a playlist drop out (inner join)."""
    measures = playlist_measures(playlist_tracks, count_repeats)
    attrs = playlist_info.where(F.col("playlist_id").isNotNull())
    return attrs.join(measures, "playlist_id", "inner").select(*SUMMARY_COLUMNS)


def build_gold_playlist_tracks(playlist_tracks: DataFrame, song_info: DataFrame,
                               album_info: DataFrame, artist_info: DataFrame) -> DataFrame:
    """Track listing: each entry with all three ids set, with its song, album
    (by the entry's own album id) and artist names. Dimensions are projected
    to key and label before joining, and are one row per key."""
    facts = playlist_tracks.where(F.col("track_uri").isNotNull() & F.col("album_uri").isNotNull()
                                  & F.col("artist_uri").isNotNull())
    songs = song_info.select("track_uri", "song_name")
    albums = album_info.select("album_uri", "album_name")
    artists = artist_info.select("artist_uri", "artist_name")
    return (facts.join(songs, "track_uri", "left")
                 .join(albums, "album_uri", "left")
                 .join(artists, "artist_uri", "left")
                 .select("playlist_id", "position", "song_name", "album_name", "artist_name"))


def build_gold_playlist_tracks_wide(playlist_tracks_wide: DataFrame,
                                    song_info: DataFrame) -> DataFrame:
    """Listing from the wide fact table: only the song title is looked up."""
    songs = song_info.select("track_uri", "song_name")
    return (playlist_tracks_wide.where(F.col("track_uri").isNotNull())
            .join(songs, "track_uri", "left")
            .select("playlist_id", "position", "song_name", "album_name", "artist_name"))


def unreduced_listing_counts(entries: DataFrame) -> DataFrame:
    """Rows per playlist of the first load's listing when the dimensions keep
    repeated rows: for each entry, (entries of its song) x (distinct album rows
    of its album) x (distinct artist rows of its artist). Computed from
    per-key counts, so the quadratic listing itself is never materialised."""
    per_track = entries.where(F.col("track_uri").isNotNull()) \
        .groupBy("track_uri").agg(F.count(F.lit(1)).alias("n_track"))
    per_album = (entries.where(F.col("album_uri").isNotNull())
                 .select("album_name", "album_uri", "track_uri", "artist_uri").distinct()
                 .groupBy("album_uri").agg(F.count(F.lit(1)).alias("n_album")))
    per_artist = (entries.where(F.col("artist_uri").isNotNull())
                  .select("artist_name", "artist_uri").distinct()
                  .groupBy("artist_uri").agg(F.count(F.lit(1)).alias("n_artist")))
    e = entries.where(F.col("pid").isNotNull() & F.col("track_uri").isNotNull()
                      & F.col("album_uri").isNotNull() & F.col("artist_uri").isNotNull()) \
        .select("pid", "track_uri", "album_uri", "artist_uri")
    joined = (e.join(per_track, "track_uri").join(per_album, "album_uri")
               .join(per_artist, "artist_uri"))
    return (joined.groupBy(F.col("pid").alias("playlist_id"))
                  .agg(F.sum(F.col("n_track") * F.col("n_album") * F.col("n_artist"))
                       .alias("listing_rows")))


# --- queries ---------------------------------------------------------------------

def _delivery(spark: SparkSession, base_dir: str, d: int):
    pl = feeds.delivery(feeds.playlist_feed(spark, base_dir), d)
    en = feeds.delivery(feeds.entry_feed(spark, base_dir), d)
    return pl, en


def gold_playlist_info(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    pl, en = _delivery(spark, base_dir, d)
    return build_gold_playlist_info(silver.build_playlist_info(pl), silver.build_playlist_tracks(en))


def gold_playlist_info_entries(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    pl, en = _delivery(spark, base_dir, d)
    return build_gold_playlist_info(silver.build_playlist_info(pl),
                                    silver.build_playlist_tracks(en), count_repeats=True)


def gold_playlist_tracks(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    en = feeds.delivery(feeds.entry_feed(spark, base_dir), d)
    return build_gold_playlist_tracks(silver.build_playlist_tracks(en), silver.build_song_info(en),
                                      silver.build_album_info(en), silver.build_artist_info(en))


def gold_playlist_tracks_wide(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    en = feeds.delivery(feeds.entry_feed(spark, base_dir), d)
    return build_gold_playlist_tracks_wide(silver.build_playlist_tracks(en, wide=True),
                                           silver.build_song_info(en))


def gold_listing_unreduced_counts(spark: SparkSession, base_dir: str, d: int = 1) -> DataFrame:
    return unreduced_listing_counts(feeds.delivery(feeds.entry_feed(spark, base_dir), d))


# --- reference SQL (delivery 1) ------------------------------------------------

def summary_sql(playlists: str, entries: str, count_repeats: bool = False) -> str:
    """The summary over a playlist table and an entry table given as SQL."""
    n_tracks = "COUNT(track_uri)" if count_repeats else "COUNT(DISTINCT track_uri)"
    return (
        "SELECT p.playlist_id, p.playlist_name, p.description, p.collaborative, "
        "m.number_of_tracks, m.number_of_artists, m.number_of_albums, m.total_duration "
        f"FROM ({playlists}) p JOIN (SELECT playlist_id, {n_tracks} AS number_of_tracks, "
        "COUNT(DISTINCT artist_uri) AS number_of_artists, COUNT(DISTINCT album_uri) AS number_of_albums, "
        "CAST(SUM(duration) AS BIGINT) AS total_duration "
        f"FROM ({entries}) WHERE playlist_id IS NOT NULL GROUP BY playlist_id) m "
        "ON p.playlist_id = m.playlist_id")


GOLD_PLAYLIST_INFO_SQL = summary_sql(Q.silver_playlists("batch = 1"), Q.silver_entries("batch = 1"))

GOLD_PLAYLIST_INFO_ENTRIES_SQL = summary_sql(Q.silver_playlists("batch = 1"),
                                             Q.silver_entries("batch = 1"), count_repeats=True)


def listing_sql(entries: str, songs: str, albums: str, artists: str) -> str:
    return (
        "SELECT e.playlist_id, e.position, s.song_name, a.album_name, r.artist_name "
        f"FROM ({entries}) e "
        f"LEFT JOIN ({songs}) s ON s.track_uri = e.track_uri "
        f"LEFT JOIN ({albums}) a ON a.album_uri = e.album_uri "
        f"LEFT JOIN ({artists}) r ON r.artist_uri = e.artist_uri "
        "WHERE e.track_uri IS NOT NULL AND e.album_uri IS NOT NULL AND e.artist_uri IS NOT NULL")


GOLD_PLAYLIST_TRACKS_SQL = listing_sql(Q.silver_entries("batch = 1"), Q.silver_songs("batch = 1"),
                                       Q.silver_albums("batch = 1"), Q.silver_artists("batch = 1"))

GOLD_PLAYLIST_TRACKS_WIDE_SQL = (
    "SELECT e.playlist_id, e.position, s.song_name, e.album_name, e.artist_name "
    f"FROM ({Q.silver_entries('batch = 1')}) e LEFT JOIN ({Q.silver_songs('batch = 1')}) s "
    "ON s.track_uri = e.track_uri WHERE e.track_uri IS NOT NULL")

GOLD_LISTING_UNREDUCED_COUNTS_SQL = """
WITH e AS (SELECT * FROM entry_feed WHERE batch = 1),
a AS (SELECT DISTINCT album_name, album_uri, track_uri, artist_uri FROM e),
r AS (SELECT DISTINCT artist_name, artist_uri FROM e)
SELECT e1.pid AS playlist_id, COUNT(*) AS listing_rows
FROM e e1
JOIN e e2 ON e2.track_uri = e1.track_uri
JOIN a ON a.album_uri = e1.album_uri
JOIN r ON r.artist_uri = e1.artist_uri
WHERE e1.pid IS NOT NULL
GROUP BY e1.pid
"""
