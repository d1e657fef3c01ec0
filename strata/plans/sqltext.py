"""SQL text fragments shared by the reference SQL of the queries.

The reference SQL states what each query returns in plain SQL over the
input tables (registered as views under their own names), so that tests
can compare a Spark plan with an independent engine. These helpers spell
the conforming rules once.
"""

from __future__ import annotations


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def flag(c: str) -> str:
    s = f"lower({strip(c)})"
    return (f"(CASE WHEN {s} IN ('t', 'true', 'y', 'yes', '1') THEN true "
            f"WHEN {s} IN ('f', 'false', 'n', 'no', '0') THEN false END)")


def is_number(c: str) -> str:
    return f"regexp_full_match({strip(c)}, '[+-]?[0-9]+(\\.[0-9]+)?')"


def duration(c: str) -> str:
    s = strip(c)
    return (f"(CASE WHEN {is_number(c)} "
            f"THEN TRY_CAST(regexp_extract({s}, '^[+-]?[0-9]+') AS BIGINT) END)")


def asc_nulls_last(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


PLAYLIST_ORDER = asc_nulls_last(["name", "description", "collaborative", "modified_at",
                                 "num_followers"])
ENTRY_ORDER = asc_nulls_last(["track_uri", "track_name", "album_uri", "album_name",
                              "artist_uri", "artist_name", "duration_ms"])


def reduced_playlists(where: str) -> str:
    """Playlist records of the selected deliveries, one per (batch, pid)."""
    return (f"SELECT * FROM playlist_feed WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY batch, pid ORDER BY {PLAYLIST_ORDER}) = 1")


def reduced_entries(where: str) -> str:
    """Entries of the selected deliveries, one per (batch, pid, pos)."""
    return (f"SELECT * FROM entry_feed WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY batch, pid, pos ORDER BY {ENTRY_ORDER}) = 1")


def silver_playlists(where: str) -> str:
    return (f"SELECT batch, pid AS playlist_id, name AS playlist_name, description, "
            f"{flag('collaborative')} AS collaborative FROM ({reduced_playlists(where)})")


def silver_entries(where: str) -> str:
    return (f"SELECT batch, pid AS playlist_id, pos AS position, track_uri, artist_uri, "
            f"artist_name, album_uri, album_name, {duration('duration_ms')} AS duration "
            f"FROM ({reduced_entries(where)})")


def folded_playlists(where: str) -> str:
    """Per playlist and column, the latest non-NULL value over the deliveries."""
    return (f"SELECT playlist_id, "
            f"arg_max(playlist_name, batch) FILTER (WHERE playlist_name IS NOT NULL) AS playlist_name, "
            f"arg_max(description, batch) FILTER (WHERE description IS NOT NULL) AS description, "
            f"arg_max(collaborative, batch) FILTER (WHERE collaborative IS NOT NULL) AS collaborative "
            f"FROM ({silver_playlists(where)}) GROUP BY playlist_id")


def folded_entries(where: str) -> str:
    """Per playlist position and column, the latest non-NULL value over the deliveries."""
    cols = ["track_uri", "artist_uri", "album_uri", "duration"]
    aggs = ", ".join(f"arg_max({c}, batch) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in cols)
    return (f"SELECT playlist_id, position, {aggs} "
            f"FROM ({silver_entries(where)}) GROUP BY playlist_id, position")


def song_candidates(where: str) -> str:
    return (f"SELECT batch, track_uri, track_name AS song_name, {duration('duration_ms')} AS duration, "
            f"album_uri, artist_uri FROM entry_feed WHERE track_uri IS NOT NULL AND {where}")


def silver_songs(where: str) -> str:
    """Song dimension per delivery: one row per (batch, track_uri)."""
    return (f"SELECT * FROM ({song_candidates(where)}) QUALIFY row_number() OVER "
            f"(PARTITION BY batch, track_uri ORDER BY "
            f"{asc_nulls_last(['song_name', 'duration', 'album_uri', 'artist_uri'])}) = 1")


def silver_albums(where: str) -> str:
    return (f"SELECT batch, album_uri, album_name, track_uri, artist_uri FROM entry_feed "
            f"WHERE album_uri IS NOT NULL AND {where} QUALIFY row_number() OVER "
            f"(PARTITION BY batch, album_uri ORDER BY "
            f"{asc_nulls_last(['album_name', 'track_uri', 'artist_uri'])}) = 1")


def silver_artists(where: str) -> str:
    return (f"SELECT batch, artist_uri, min(artist_name) AS artist_name FROM entry_feed "
            f"WHERE artist_uri IS NOT NULL AND {where} GROUP BY batch, artist_uri")


def merged_dim(per_batch: str, key: str, prefer: str = "existing") -> str:
    """The row of the earliest (or latest) delivery holding each key."""
    direction = "ASC" if prefer == "existing" else "DESC"
    return (f"SELECT * EXCLUDE (batch) FROM ({per_batch}) QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY batch {direction}) = 1")
