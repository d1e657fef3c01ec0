"""Exported playlist documents, samples of deliveries, and lakes of the first layout. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from strata import schemas as S
from strata.plans import layout, silver
from strata.sources.lake import Lake


def test_upgraded_lake_equals_one_built_from_the_feed(spark, tmp_path):
    entries = spark.createDataFrame(
        [(1, 1, 0, "t1", None, "a1", "A", "r1", None, " 12.7 "), (1, 1, 0, "t1", None, "a1", "A", "r1", None, " 12.7 "),
         (1, 1, 1, "t1", "T", "a1", None, "r1", "R", "n/a"), (1, None, None, "t2", None, "a2", None, None, "X", None)], S.ENTRY_FEED)
    playlists = spark.createDataFrame([(1, 1, None, "d", " YES ", None, 1), (1, 1, "P", None, "no", None, 1),
                                       (1, None, None, None, None, None, None)], S.PLAYLIST_FEED)
    lake, length = Lake(spark, str(tmp_path)), "duration_ms AS duration"
    old = {"song_info": entries.selectExpr("track_name AS name", "track_uri", length, "album_uri", "artist_uri"),
           "album_info": entries.selectExpr("album_name AS name", "album_uri", "track_uri", "artist_uri").distinct(),
           "artist_info": entries.selectExpr("artist_name AS name", "artist_uri").distinct(),
           "playlist_info": playlists.selectExpr("name", "pid AS playlist_id", "description", "collaborative"),
           "playlist_tracks": entries.selectExpr("pid AS playlist_id", "pos AS position", "track_uri", "artist_uri", "album_uri", length)}
    lake.publish_many("silver", old)
    report = {r[0]: tuple(r[1:]) for r in layout.upgrade_lake(lake).collect()}
    assert report == {"song_info": (4, 2, 1), "album_info": (3, 2, 1), "artist_info": (3, 1, 0), "playlist_info": (3, 2, 1),
                      "playlist_tracks": (4, 3, None)}
    for table, want in silver.build_silver(playlists, entries).items():
        stored = lake.read("silver", table)
        assert stored.columns == want.columns and Counter(stored.collect()) == Counter(want.collect())
    numbers = {t: lake.latest("silver", t) for t in old}
    again = {r[0]: tuple(r[1:]) for r in layout.upgrade_lake(lake).collect()}
    assert again["song_info"] == (2, 2, 1) and numbers == {t: lake.latest("silver", t) for t in old}
