"""Streaming jobs restarted between deliveries, and the versioned build
stopped and resumed. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas as S
from strata.plans import builds, maintain
from strata.sources.lake import Lake, new_work_path
from strata.streaming import jobs

T0 = dt.datetime(2025, 1, 10, 12, 0, 0)


def _playlists(spark, rows):
    return spark.createDataFrame(rows, S.PLAYLIST_FEED)


def _entries(spark, rows):
    full = [(b, p, q, t, f"song {t}", "alb", "album", "art", "artist", d) for b, p, q, t, d in rows]
    return spark.createDataFrame(full, S.ENTRY_FEED)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


PLAYLIST_ROWS = [
    (1, 1, "one", "first", "true", T0, 5), (1, 1, "uno", None, "false", T0, 5),
    (1, None, "nobody", None, None, T0, None), (1, 2, "two", None, "yes", T0, 1),
    (2, 1, None, "second", "no", T0 + dt.timedelta(days=60), 7),
    (2, 3, "three", None, " TRUE ", T0 + dt.timedelta(days=61), None),
    (3, 2, "deux", None, None, T0 + dt.timedelta(days=120), 2),
]


def test_stream_upsert_equals_fold_across_restarts(spark):
    work = new_work_path(spark, "test-stream")
    feed = _playlists(spark, PLAYLIST_ROWS)
    for b in (1, 2, 3):
        feed.where(F.col("batch") == b).write.parquet(f"{work}/landing/d{b}")
        jobs.start_playlist_upsert(spark, f"{work}/landing/*", f"{work}/lake",
                                   f"{work}/checkpoint").awaitTermination()
    got = Lake(spark, f"{work}/lake").read("silver", "playlist_info")
    want = maintain.fold_playlists(maintain.playlists_per_batch(feed))
    assert _bag(got) == _bag(want.select(*S.PLAYLIST_INFO.fieldNames()))


def test_stream_gold_waits_for_late_playlist_record(spark):
    work = new_work_path(spark, "test-stream")
    entries = _entries(spark, [(1, 7, 0, "A", "100"), (1, 7, 1, "B", "50"), (2, 7, 2, "C", "10")])
    records = _playlists(spark, [(2, 7, "late", None, "true", T0, 3)])

    def run():
        jobs.start_gold_summary(spark, f"{work}/playlists/*", f"{work}/entries/*", f"{work}/lake",
                                f"{work}/checkpoint").awaitTermination()

    entries.where("batch = 1").write.parquet(f"{work}/entries/d1")
    records.limit(0).write.parquet(f"{work}/playlists/d0")
    run()
    lake = Lake(spark, f"{work}/lake")
    assert not lake.exists("gold", "playlist_info") or lake.read("gold", "playlist_info").count() == 0
    records.write.parquet(f"{work}/playlists/d2")
    entries.where("batch = 2").write.parquet(f"{work}/entries/d2")
    run()
    row = lake.read("gold", "playlist_info").collect()
    assert [(r.playlist_id, r.playlist_name, r.number_of_tracks, r.total_duration) for r in row] == \
        [(7, "late", 3, 160)]


def test_edits_per_day_drop_days_behind_watermark(spark):
    work = new_work_path(spark, "test-stream")
    day = dt.timedelta(days=1)
    rows = [
        (1, 1, "a", None, None, T0, None), (1, 2, "b", None, None, T0 + 10 * day, None),
        # Delivery 2: one edit 20 days behind the newest edit of delivery 1 (dropped)
        # and one 3 days behind it (kept: its day ends after the watermark).
        (2, 3, "c", None, None, T0 - 10 * day, None), (2, 4, "d", None, None, T0 + 7 * day, None),
        (2, 4, "d", None, None, T0 + 7 * day, None), (2, 5, "e", None, None, None, None),
    ]
    feed = _playlists(spark, rows)
    for b in (1, 2):
        feed.where(F.col("batch") == b).write.parquet(f"{work}/landing/d{b}")
        jobs.start_edits_per_day(spark, f"{work}/landing/*", f"{work}/lake",
                                 f"{work}/checkpoint").awaitTermination()
    got = {r.day_start.date(): (r.edits, r.playlists)
           for r in jobs.edits_per_day(Lake(spark, f"{work}/lake")).collect()}
    assert got == {T0.date(): (1, 1), (T0 + 10 * day).date(): (1, 1), (T0 + 7 * day).date(): (2, 1)}


def _build_inputs(spark):
    pf = _playlists(spark, PLAYLIST_ROWS)
    ef = _entries(spark, [(1, 1, 0, "A", "100"), (1, 2, 0, "B", "20"), (2, 1, 0, "C", None),
                          (2, 3, 0, "D", "5"), (3, 2, 1, "E", "7")])
    fixes = spark.createDataFrame([(1, 1, "fixed", None, 1, None), (2, 2, None, False, 2, None)],
                                  S.PLAYLIST_FIXES)
    return pf, ef, fixes


def test_versioned_build_resumes_after_stops(spark):
    pf, ef, fixes = _build_inputs(spark)
    steps = builds.default_steps([1, 2, 3])
    straight = Lake(spark, new_work_path(spark, "test-build"))
    assert builds.build_versioned(straight, pf, ef, fixes, steps)
    lake = Lake(spark, new_work_path(spark, "test-build"))
    assert not builds.build_versioned(lake, pf, ef, fixes, steps, max_steps=3)
    assert sorted(builds.completed_steps(lake)) == [1, 2, 3]

    def stop_in_write(step, table, df):
        if step == 5 and table == "playlist_tracks":
            return df.where(F.raise_error(F.lit("made-up stop")).isNull())
        return df

    try:
        builds.build_versioned(lake, pf, ef, fixes, steps, before_publish=stop_in_write)
        raise AssertionError("the write should have failed")
    except Exception as e:  # the made-up stop surfaces as a failed Spark job
        assert "made-up stop" in str(e)
    assert sorted(builds.completed_steps(lake)) == [1, 2, 3, 4]
    assert builds.build_versioned(lake, pf, ef, fixes, steps)
    for layer, table in [("gold", "playlist_info"), ("silver", "playlist_tracks"),
                         ("silver", "playlist_info"), ("silver", "song_info")]:
        assert _bag(lake.read(layer, table)) == _bag(straight.read(layer, table))
    # Earlier snapshots stay readable: the first playlist state is delivery 1 alone.
    first = {r.playlist_id: r.playlist_name for r in lake.read("silver", "playlist_info", 1).collect()}
    assert first == {1: "one", 2: "two", None: "nobody"}


def _half_written(spark, path):
    """A folder as a stopped write leaves it: data, but no success marker."""
    spark.range(1).select(F.lit("{}").alias("value")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(path)


def test_build_resumes_after_a_stop_in_its_own_records(spark, monkeypatch):
    pf, ef, fixes = _build_inputs(spark)
    steps = builds.default_steps([1, 2])
    lake = Lake(spark, new_work_path(spark, "test-build"))
    assert not builds.build_versioned(lake, pf, ef, fixes, steps, max_steps=2)
    _half_written(spark, f"{lake.root}/_steps/step=3-stopped")
    whole = lake.publish_many

    def stop_before_listing(layer, tables, fmt=None):
        if layer == "gold":
            whole(layer, {"playlist_info": tables["playlist_info"]}, fmt)
            raise RuntimeError("made-up stop")
        return whole(layer, tables, fmt)

    monkeypatch.setattr(lake, "publish_many", stop_before_listing)
    with pytest.raises(RuntimeError, match="made-up stop"):
        builds.build_versioned(lake, pf, ef, fixes, steps)
    monkeypatch.undo()
    assert not lake.exists("gold", "playlist_tracks")
    assert builds.build_versioned(lake, pf, ef, fixes, steps)
    assert lake.exists("gold", "playlist_tracks")
    # Two more steps: gold follows the newest silver tables, and a further run changes nothing.
    longer = builds.default_steps([1, 2, 3])
    assert builds.build_versioned(lake, pf, ef, fixes, longer)
    latest = lake.latest("gold", "playlist_info")
    assert builds.build_versioned(lake, pf, ef, fixes, longer) and lake.latest("gold", "playlist_info") == latest
    straight = Lake(spark, new_work_path(spark, "test-build"))
    builds.build_versioned(straight, pf, ef, fixes, longer)
    for table in ("playlist_info", "playlist_tracks"):
        assert _bag(lake.read("gold", table)) == _bag(straight.read("gold", table))


def test_rename_is_a_step_of_the_build(spark):
    pf, ef, fixes = _build_inputs(spark)
    steps = [builds.Step("delivery", 1), builds.Step("rename", 0, 2, "new"), builds.Step("rename", 0, 99, "nobody's")]
    lake = Lake(spark, new_work_path(spark, "test-build"))
    assert builds.build_versioned(lake, pf, ef, fixes, steps)
    names = [{r.playlist_id: r.playlist_name for r in
              lake.read("silver", "playlist_info", done["tables"]["playlist_info"]).collect()}
             for _, done in sorted(builds.completed_steps(lake).items())]
    assert names == [{1: "one", 2: "two", None: "nobody"}, *[{1: "one", 2: "new", None: "nobody"}] * 2]
