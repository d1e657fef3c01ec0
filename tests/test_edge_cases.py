"""Hand-sized cases for the lake's rules. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions.conform import duration_from_text, flag_from_text
from strata.operators import merge
from strata.plans import builds, gold, maintain, reports, silver
from strata.sources.lake import Lake, new_work_path


def entries(spark, rows):
    """Entry rows (batch, pid, pos, track, album, artist, duration_ms); names derive from ids."""
    full = [(b, p, q, t, t and f"song {t}", al, al and f"album {al}", ar, ar and f"artist {ar}", d)
            for b, p, q, t, al, ar, d in rows]
    return spark.createDataFrame(full, S.ENTRY_FEED)


def playlists(spark, rows):
    """Playlist rows (batch, pid, name, description, collaborative)."""
    full = [(b, p, n, d, c, None, None) for b, p, n, d, c in rows]
    return spark.createDataFrame(full, S.PLAYLIST_FEED)


def test_repeated_track_counts(spark):
    e = entries(spark, [(1, 1, 0, "A", "X", "R", "100"), (1, 1, 1, "A", "X", "R", "100"),
                        (1, 1, 2, "B", "X", "R", "50")])
    p = playlists(spark, [(1, 1, "mix", None, "true")])
    pi, pt = silver.build_playlist_info(p), silver.build_playlist_tracks(e)
    g1 = gold.build_gold_playlist_info(pi, pt).collect()[0]
    g2 = gold.build_gold_playlist_info(pi, pt, count_repeats=True).collect()[0]
    assert (g1.number_of_tracks, g2.number_of_tracks) == (2, 3)
    assert g1.total_duration == g2.total_duration == 250


def test_listing_has_one_row_per_entry_and_unreduced_grain(spark):
    e = entries(spark, [(1, 1, 0, "A", "X", "R", "100"), (1, 1, 1, "A", "X", "R", "100"),
                        (1, 1, 2, "B", "X", "R", "50")])
    listing = gold.build_gold_playlist_tracks(silver.build_playlist_tracks(e), silver.build_song_info(e),
                                              silver.build_album_info(e), silver.build_artist_info(e))
    assert listing.count() == 3
    assert gold.unreduced_listing_counts(e).collect()[0].listing_rows == 10


def test_first_load_grains_repeat_rows(spark):
    e = entries(spark, [(1, 1, 0, "A", "X", "R", "100"), (1, 1, 1, "A", "X", "R", "100"),
                        (1, 1, 2, "B", "X", "R", "50")])
    wide = e.select(F.col("pid").alias("playlist_id"), F.col("pos").alias("position"),
                    "track_uri", "album_uri", "artist_uri", "artist_name", "album_name")
    facts = wide.drop("artist_name", "album_name")
    songs = silver.build_song_info(e, dedupe="none")
    first_load = gold.build_gold_playlist_tracks(facts, songs, silver.build_album_info(e, dedupe="rows"),
                                                 silver.build_artist_info(e, dedupe="rows"))
    assert first_load.count() == 10
    assert gold.build_gold_playlist_tracks_wide(wide, songs).count() == 5


def test_empty_playlist_and_orphan_entry(spark):
    e = entries(spark, [(1, 1, 0, "A", "X", "R", "100"), (1, 9, 0, "B", "Y", "Q", "50")])
    p = playlists(spark, [(1, 1, "one", None, "true"), (1, 2, "empty", None, "false")])
    pt = silver.build_playlist_tracks(e)
    g1 = gold.build_gold_playlist_info(silver.build_playlist_info(p), pt)
    assert [r.playlist_id for r in g1.collect()] == [1]
    listing = gold.build_gold_playlist_tracks(pt, silver.build_song_info(e),
                                              silver.build_album_info(e), silver.build_artist_info(e))
    assert sorted(r.playlist_id for r in listing.collect()) == [1, 9]


def test_all_durations_null_gives_null_total(spark):
    e = entries(spark, [(1, 1, 0, "A", "X", "R", None), (1, 1, 1, "B", "X", "R", "n/a")])
    p = playlists(spark, [(1, 1, "one", None, "true")])
    g1 = gold.build_gold_playlist_info(silver.build_playlist_info(p), silver.build_playlist_tracks(e))
    assert g1.collect()[0].total_duration is None


def test_conflicting_artist_name_keeps_existing_or_incoming(spark):
    e = spark.createDataFrame([(1, 1, 0, "A", "a", "X", "x", "R", "X name", "1"),
                               (2, 1, 0, "A", "a", "X", "x", "R", "Y name", "1")], S.ENTRY_FEED)
    keep = maintain.merged_artist_info(e).collect()[0].artist_name
    take = maintain.merged_artist_info(e, prefer="incoming").collect()[0].artist_name
    assert (keep, take) == ("X name", "Y name")


def test_null_update_keeps_old_value(spark):
    old = spark.createDataFrame([(1, "a", "text", True)], S.PLAYLIST_INFO)
    new = spark.createDataFrame([(1, "b", None, None)], S.PLAYLIST_INFO)
    r = merge.upsert(old, new, ["playlist_id"]).collect()[0]
    assert (r.playlist_name, r.description, r.collaborative) == ("b", "text", True)


def test_shortened_playlist_keeps_old_tail(spark):
    old = silver.build_playlist_tracks(entries(spark, [(1, 1, q, f"T{q}", "X", "R", "10")
                                                       for q in range(3)]))
    new = silver.build_playlist_tracks(entries(spark, [(2, 1, 0, "NEW", "X", "R", "10")]))
    rows = {r.position: r.track_uri for r in merge.upsert(old, new, ["playlist_id", "position"]).collect()}
    assert rows == {0: "NEW", 1: "T1", 2: "T2"}


def test_correction_then_delivery(spark):
    fixes = spark.createDataFrame([(1, 1, "fixed", None, 1, None)], S.PLAYLIST_FIXES)
    later_named = playlists(spark, [(1, 1, "a", None, "true"), (2, 1, "c", None, None)])
    later_null = playlists(spark, [(1, 1, "a", None, "true"), (2, 1, None, None, None)])
    named = maintain.state_with_fixes(maintain.playlists_per_batch(later_named), fixes, 2)
    kept = maintain.state_with_fixes(maintain.playlists_per_batch(later_null), fixes, 2)
    assert named.collect()[0].playlist_name == "c"
    assert kept.collect()[0].playlist_name == "fixed"


def test_unknown_and_false_corrections(spark):
    base = spark.createDataFrame([(1, "a", "d", True)], S.PLAYLIST_INFO)
    fixes = spark.createDataFrame([(1, 1, None, False, 1, None), (2, 99, "ghost", True, 1, None)],
                                  S.PLAYLIST_FIXES)
    out = merge.patch_rows(base, fixes, ["playlist_id"], ["playlist_name", "collaborative"]).collect()
    assert [(r.playlist_id, r.playlist_name, r.description, r.collaborative) for r in out] == \
        [(1, "a", "d", False)]


def test_duplicate_and_null_keys_applied_twice(spark):
    base = spark.createDataFrame([(1, "a", None, None)], S.PLAYLIST_INFO)
    delivery = playlists(spark, [(2, 1, "b", None, "yes"), (2, 1, "c", None, "no"),
                                 (2, None, "nobody", None, None)])
    new = silver.build_playlist_info(delivery)
    once = merge.upsert(base, new, ["playlist_id"])
    twice = merge.upsert(once, new, ["playlist_id"])
    rows = sorted(twice.collect(), key=lambda r: (r.playlist_id is not None, r.playlist_id))
    assert [(r.playlist_id, r.playlist_name) for r in rows] == [(None, "nobody"), (1, "b")]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_listing_uses_entry_album(spark):
    e = entries(spark, [(1, 1, 0, "A", "X", "R", "10"), (1, 2, 0, "A", "Z", "R", "10")])
    listing = gold.build_gold_playlist_tracks(silver.build_playlist_tracks(e), silver.build_song_info(e),
                                              silver.build_album_info(e), silver.build_artist_info(e))
    assert {r.playlist_id: r.album_name for r in listing.collect()} == {1: "album X", 2: "album Z"}


@pytest.mark.parametrize("text, want", [("true", True), (" true ", True), ("yes", True),
                                        ("0", False), ("n/a", None), ("", None), (None, None)])
def test_flags(spark, text, want):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(flag_from_text("c")).collect()[0][0] == want


@pytest.mark.parametrize("text, want", [("12", 12), ("12.7", 12), ("x", None), (" 201000 ", 201000),
                                        ("-12.7", -12), ("1e5", None), ("NaN", None), ("3:45", None),
                                        ("99999999999999999999", None)])
def test_durations(spark, text, want):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(duration_from_text("c")).collect()[0][0] == want


def test_json_copy_keeps_all_null_column(spark):
    lake = Lake(spark, new_work_path(spark, "edge"))
    pi = spark.createDataFrame([(1, "a", None, True), (2, "b", None, None)], S.PLAYLIST_INFO)
    lake.publish("silver", "playlist_info", pi)
    out = reports.convert_tables(spark, lake, new_work_path(spark, "edge-json"), "json",
                                 ("playlist_info",)).collect()[0]
    assert (out.source_rows, out.copy_rows, out.same_content) == (2, 2, True)


def test_failed_rewrite_leaves_previous_snapshot(spark):
    lake = Lake(spark, new_work_path(spark, "edge"))
    pi = spark.createDataFrame([(1, "a", None, True)], S.PLAYLIST_INFO)
    lake.publish("silver", "playlist_info", pi)

    def broken(df):
        return df.where(F.raise_error(F.lit("made-up failure")).isNull())

    with pytest.raises(Exception):
        lake.rewrite("silver", "playlist_info", broken)
    assert lake.latest("silver", "playlist_info") == 1
    assert lake.read("silver", "playlist_info").collect()[0].playlist_name == "a"
    lake.rewrite("silver", "playlist_info", lambda df: df.withColumn("playlist_name", F.lit("b")))
    assert lake.latest("silver", "playlist_info") == 3
    assert lake.read("silver", "playlist_info").collect()[0].playlist_name == "b"
    assert lake.read("silver", "playlist_info", 1).collect()[0].playlist_name == "a"


def test_sampler_reports_missing_table(spark):
    root = new_work_path(spark, "edge")
    lake = Lake(spark, root)
    pi = spark.createDataFrame([(2, "b", None, True), (None, "n", None, None), (1, "a", None, None)],
                               S.PLAYLIST_INFO)
    lake.publish("silver", "playlist_info", pi)
    rows = reports.inspect_lake(spark, root).collect()
    assert sum(r.status == "error" for r in rows) == 6
    ok = [r for r in rows if r.status == "ok"]
    assert [r.rank for r in ok] == [1, 2, 3]
    assert '"playlist_id":null' in ok[0].row_json


def test_footprint_counts_only_data_files(spark):
    root = new_work_path(spark, "edge")
    lake = Lake(spark, root)
    lake.publish("silver", "artist_info", spark.createDataFrame([("r", "n")], S.ARTIST_INFO).coalesce(1))
    out = reports.storage_footprint_of(spark, root).collect()
    assert [(r.layer, r.table_name, r.files) for r in out] == [("silver", "artist_info", 1)]
    folder = lake.table_dir("silver", "artist_info").replace("file:", "") + "/snapshot=1"
    names = os.listdir(folder)
    assert "_SUCCESS" in names and any(n.startswith(".") for n in names)
    data = [n for n in names if not n.startswith(("_", "."))]
    assert out[0].bytes == sum(os.path.getsize(os.path.join(folder, n)) for n in data)


def test_new_playlist_names_reach_gold(spark):
    root = new_work_path(spark, "edge")
    lake = Lake(spark, root)
    e1 = entries(spark, [(1, 1, 0, "A", "X", "R", "10")])
    p1 = playlists(spark, [(1, 1, "first", None, "true")])
    builds.load_initial(lake, p1, e1)
    e2 = entries(spark, [(2, 2, 0, "NEW", "X2", "R2", "20")])
    p2 = playlists(spark, [(2, 2, "second", None, "false")])
    builds.merge_delivery(lake, p2, e2, None)
    names = {r.playlist_id: r.playlist_name for r in lake.read("gold", "playlist_info").collect()}
    assert names == {1: "first", 2: "second"}
    songs = {r.song_name for r in lake.read("gold", "playlist_tracks").collect()}
    assert songs == {"song A", "song NEW"}
