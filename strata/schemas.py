"""Declared schemas and keys of the raw feeds and the lake tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed tables, typed as received.
PLAYLIST_FEED = T.StructType([
    T.StructField("batch", T.IntegerType()),
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("collaborative", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("num_followers", T.LongType()),
])

ENTRY_FEED = T.StructType([
    T.StructField("batch", T.IntegerType()),
    T.StructField("pid", T.LongType()),
    T.StructField("pos", T.LongType()),
    T.StructField("track_uri", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("album_uri", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("artist_uri", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("duration_ms", T.StringType()),
])

PLAYLIST_FIXES = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("playlist_id", T.LongType()),
    T.StructField("playlist_name", T.StringType()),
    T.StructField("collaborative", T.BooleanType()),
    T.StructField("after_batch", T.IntegerType()),
    T.StructField("fixed_at", T.TimestampType()),
])

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("line", T.StringType()),
])

DELIVERIES = T.StructType([
    T.StructField("batch", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("delivered_at", T.TimestampType()),
])

# Columns of a playlist record and of an entry other than the delivery and key.
PLAYLIST_ATTRS = ["name", "description", "collaborative", "modified_at", "num_followers"]
ENTRY_ATTRS = ["track_uri", "track_name", "album_uri", "album_name",
               "artist_uri", "artist_name", "duration_ms"]

# Canonical silver and gold tables.
SONG_INFO = T.StructType([
    T.StructField("track_uri", T.StringType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("duration", T.LongType()),
    T.StructField("album_uri", T.StringType()),
    T.StructField("artist_uri", T.StringType()),
])

ALBUM_INFO = T.StructType([
    T.StructField("album_uri", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("track_uri", T.StringType()),
    T.StructField("artist_uri", T.StringType()),
])

ARTIST_INFO = T.StructType([
    T.StructField("artist_uri", T.StringType()),
    T.StructField("artist_name", T.StringType()),
])

PLAYLIST_INFO = T.StructType([
    T.StructField("playlist_id", T.LongType()),
    T.StructField("playlist_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("collaborative", T.BooleanType()),
])

PLAYLIST_TRACKS = T.StructType([
    T.StructField("playlist_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("track_uri", T.StringType()),
    T.StructField("artist_uri", T.StringType()),
    T.StructField("album_uri", T.StringType()),
    T.StructField("duration", T.LongType()),
])

PLAYLIST_TRACKS_WIDE = T.StructType([
    T.StructField("playlist_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("track_uri", T.StringType()),
    T.StructField("artist_uri", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("album_uri", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("duration", T.LongType()),
])

GOLD_PLAYLIST_INFO = T.StructType([
    T.StructField("playlist_id", T.LongType()),
    T.StructField("playlist_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("collaborative", T.BooleanType()),
    T.StructField("number_of_tracks", T.LongType()),
    T.StructField("number_of_artists", T.LongType()),
    T.StructField("number_of_albums", T.LongType()),
    T.StructField("total_duration", T.LongType()),
])

GOLD_PLAYLIST_TRACKS = T.StructType([
    T.StructField("playlist_id", T.LongType()),
    T.StructField("position", T.LongType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("artist_name", T.StringType()),
])

# Key columns of each lake table.
KEYS = {
    "song_info": ["track_uri"],
    "album_info": ["album_uri"],
    "artist_info": ["artist_uri"],
    "playlist_info": ["playlist_id"],
    "playlist_tracks": ["playlist_id", "position"],
    "gold_playlist_info": ["playlist_id"],
    "gold_playlist_tracks": ["playlist_id", "position"],
}

# The column that splits each table, silver or gold, into buckets.
BUCKET_KEYS = {t: KEYS[t][0] for t in ("song_info", "album_info", "artist_info", "playlist_info", "playlist_tracks")}

SILVER_SCHEMAS = {
    "song_info": SONG_INFO,
    "album_info": ALBUM_INFO,
    "artist_info": ARTIST_INFO,
    "playlist_info": PLAYLIST_INFO,
    "playlist_tracks": PLAYLIST_TRACKS,
}
