"""Partial writes, expiry, erasure and withdrawal, with stops in between. All playlists are made up for the tests."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata import schemas as S
from strata.plans import builds, retention
from strata.sources.lake import Lake, new_work_path

TABLES = [("silver", t) for t in builds.SILVER_TABLES] + [("gold", "playlist_info"), ("gold", "playlist_tracks")]


@pytest.fixture(scope="module")
def feeds_of_three(spark):
    """Delivery 1 holds forty playlists; 2 changes one of them and adds one; 3 changes another."""
    playlists = [(1, p, f"name {p}", None, "true", None, 1) for p in [*range(40), None]]
    playlists += [(2, 5, "new name", None, None, None, 1), (2, 77, "late", None, "no", None, 1), (3, 6, None, "text", None, None, 1)]
    songs = [(1, p, i, f"t{(p or 0) % 9}{i}") for p in [*range(40), None] for i in range(3)]
    songs += [(2, 5, 0, "t00"), (2, 77, 0, "new song"), (3, 6, 3, "t01"), (3, 77, 0, "t02")]
    entries = [(b, p, i, t, f"song {t}", f"al{t}", "album", f"ar{t[:2]}", "artist", "100") for b, p, i, t in songs]
    fixes = [(1, 5, "fixed", None, 1, None), (2, 6, None, False, 2, None), (3, 999, "nobody", None, 2, None)]
    return (spark.createDataFrame(playlists, S.PLAYLIST_FEED), spark.createDataFrame(entries, S.ENTRY_FEED),
            spark.createDataFrame(fixes, S.PLAYLIST_FIXES))


def _build(spark, feeds_of_three, batches=(1, 2, 3)):
    lake = Lake(spark, new_work_path(spark, "test-retention"), buckets=16)
    assert builds.build_versioned(lake, *feeds_of_three, builds.default_steps(batches))
    return lake


def _rows(df):
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def _states(lake):
    """The rows of every stored state and of both gold tables."""
    found = {(n, t): _rows(lake.read("silver", t, m["tables"][t]))
             for n, m in builds.completed_steps(lake).items() if n >= retention.first_kept_step(lake) for t in builds.SILVER_TABLES}
    return found | {t: _rows(lake.read("gold", t)) for t in ("playlist_info", "playlist_tracks")}


def _data_files(lake):
    return {f for f in glob.glob(f"{lake.root.removeprefix('file:')}/**/*.parquet", recursive=True)}


def test_a_small_delivery_writes_only_its_buckets(spark, feeds_of_three):
    lake = _build(spark, feeds_of_three)
    for batch, most in ((2, 2), (3, 2)):
        step = retention.delivery_steps(lake)[batch]
        for table in retention.PLAYLIST_TABLES:
            n = builds.completed_steps(lake)[step]["tables"][table]
            folder = lake.table_dir("silver", table).removeprefix("file:")
            assert 1 <= len(glob.glob(f"{folder}/snapshot={n}/_bucket=*")) <= most
    assert lake.read("silver", "playlist_info").count() == 42
    # Without new songs, albums or artists these tables get no new snapshot.
    steps = builds.completed_steps(lake)
    assert steps[5]["tables"]["song_info"] == steps[4]["tables"]["song_info"] != steps[1]["tables"]["song_info"]


def test_merging_again_changes_no_summary(spark, feeds_of_three):
    playlists, entries, fixes = feeds_of_three
    lake = Lake(spark, new_work_path(spark, "test-refresh"), buckets=16)
    builds.load_initial(lake, playlists.where("batch = 1"), entries.where("batch = 1"))
    changed = []
    for _ in range(2):
        before = lake.latest("gold", "playlist_info")
        touched = builds.merge_delivery(lake, playlists.where("batch = 2"), entries.where("batch = 2"), fixes.where("after_batch = 2"))
        assert len(touched) < 16
        changed.append({r.playlist_id: r.change for r in builds.changed_rows(
            lake.read("gold", "playlist_info", before), lake.read("gold", "playlist_info"), "playlist_id").collect()})
    assert changed == [{5: "changed", 6: "changed", 77: "added"}, {}]


def test_expired_states_go_and_kept_ones_stay(spark, feeds_of_three):
    lake = _build(spark, feeds_of_three)
    before, files = _states(lake), _data_files(lake)
    another = Lake(spark, lake.root, buckets=16)
    assert retention.expire_states(another, 2) == 0 and _data_files(lake) == files  # it wrote none of them
    assert retention.expire_states(lake, 2) > 0
    assert len(_data_files(lake)) < len(files)
    after = _states(lake)
    assert after == {k: v for k, v in before.items() if k in after} and {k[0] for k in after if k[0] in range(9)} == {3, 4, 5, 6}
    assert retention.expire_states(lake, 2) == retention.expire_states(lake, 1) == 0
    with pytest.raises(FileNotFoundError, match="expired"):
        lake.read("silver", "playlist_info", 1)


def test_expiry_goes_on_after_a_stop(spark, feeds_of_three, monkeypatch):
    lake = _build(spark, feeds_of_three)
    before, whole = _states(lake), lake.remove

    def stop_halfway(paths):
        whole(list(paths)[:1])
        raise RuntimeError("made-up stop")

    monkeypatch.setattr(lake, "remove", stop_halfway)
    with pytest.raises(RuntimeError):
        retention.expire_states(lake, 3)
    monkeypatch.undo()
    assert all(before[k] == v for k, v in _states(lake).items())
    assert retention.expire_states(lake, 3) > 0 and all(before[k] == v for k, v in _states(lake).items())


@pytest.mark.parametrize("stop", [None, "_write", "remove"])
def test_erased_playlists_are_in_no_file(spark, feeds_of_three, monkeypatch, stop):
    lake = _build(spark, feeds_of_three)
    before, ids = _states(lake), {5, 77, 999}
    asked = spark.createDataFrame([(i,) for i in [*ids, None, 5]], "playlist_id long")
    if stop:
        monkeypatch.setattr(lake, stop, lambda *_: (_ for _ in ()).throw(RuntimeError("made-up stop")))
        with pytest.raises(RuntimeError):
            retention.erase_from_lake(lake, asked)
        monkeypatch.undo()
    retention.erase_from_lake(lake, asked)
    held = [f for f in _data_files(lake) if "/requests/" not in f and "playlist_" in f]
    assert held and spark.read.parquet(*held).where(F.col("playlist_id").isin(*ids)).isEmpty()

    def expected(key, rows):
        table = key[1] if isinstance(key, tuple) else key
        if not table.startswith("playlist_"):
            return rows
        layer = "silver" if isinstance(key, tuple) else "gold"
        at = sorted(lake.read(layer, table).columns).index("playlist_id")
        return Counter({r: n for r, n in rows.items() if r[at] not in ids})

    after, files = _states(lake), _data_files(lake)
    assert after == {k: expected(k, v) for k, v in before.items()}
    retention.erase_from_lake(lake, asked)
    assert _data_files(lake) == files


def test_withdrawn_delivery_stays_away(spark, feeds_of_three):
    lake, without = _build(spark, feeds_of_three), Lake(spark, new_work_path(spark, "test-without"), buckets=16)
    steps = [s for s in builds.default_steps([1, 2, 3]) if s != builds.Step("delivery", 2)]
    builds.build_versioned(without, *feeds_of_three, steps)
    before = _states(lake)
    assert retention.withdraw(lake, 2, *feeds_of_three)
    assert all(_rows(lake.read(*t)) == _rows(without.read(*t)) for t in TABLES)
    assert all(before[k] == v for k, v in _states(lake).items() if k in before and isinstance(k, tuple))
    files = _data_files(lake)
    assert not retention.withdraw(lake, 2, *feeds_of_three) and not retention.withdraw(lake, 9, *feeds_of_three)
    assert builds.build_versioned(lake, *feeds_of_three, builds.default_steps([1, 2, 3])) and _data_files(lake) == files
    # A later delivery goes on from there, and a second withdrawal leaves out both.
    playlists, entries, fixes = feeds_of_three
    more = (playlists.union(playlists.where("batch = 2").withColumn("batch", F.lit(4))), entries, fixes)
    assert builds.build_versioned(lake, *more, builds.default_steps([1, 2, 3, 4]))
    assert lake.read("silver", "playlist_info").where("playlist_id = 77").count() == 1
    retention.erase_from_lake(lake, spark.createDataFrame([(6,)], "playlist_id long"))
    assert retention.withdraw(lake, 4, *more)
    assert _rows(lake.read("silver", "playlist_info")) == _rows(without.read("silver", "playlist_info").where(
        "playlist_id IS NULL OR playlist_id <> 6"))


def test_the_only_delivery_can_be_withdrawn(spark, feeds_of_three):
    lake = _build(spark, feeds_of_three, (1,))
    assert retention.withdraw(lake, 1, *feeds_of_three)
    assert all(lake.read(*t).isEmpty() for t in TABLES)
