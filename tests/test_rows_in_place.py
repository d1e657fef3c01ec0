"""Merging entries moves only those that share their key with another row."""

import random

from strata import schemas as S
from strata.operators import merge, repeats
from strata.plans import maintain, silver
from strata.sources.lake import Lake, Part
from strata.streaming import jobs


def _entries(spark, seed: int, batch: int, playlists: range):
    """Entries made up for these tests: some repeated, some without a playlist, a position or other values."""
    rng, rows = random.Random(seed), []
    for pid in [*playlists, None]:
        for pos in [*range(-3, 40), None]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2 if pos != 7 else 3])):
                n = rng.randrange(50)
                rows.append((batch, pid, pos, *[rng.choice([None, f"{c}{n}", f"{c}{n}"]) for c in "sSbBaA"], rng.choice(["1000", None, "x"])))
    return spark.createDataFrame(rows, S.ENTRY_FEED).repartition(5)


def _bag(df):
    return sorted(map(repr, df.collect()))


def _in_place(rows) -> bool:
    """Whether ``rows`` aren't dealt out to buckets before they are written."""
    return "RebalancePartitions" not in rows._jdf.queryExecution().analyzed().toString()


def test_split_keeps_single_rows_apart(spark):
    keys = [(p, n) for p in range(200) for n in range(-20, 30)]
    again = [(p, 5) for p in range(0, 200, 20)] + [(1, -20), (None, 1), (1, None)]
    rows = spark.createDataFrame(keys + again, "p long, n long")
    repeated, alone = repeats.split(rows, repeats.repeated_keys([rows]), "p", "n")
    alone = {tuple(r) for r in alone.collect()}
    assert not alone & set(again)
    assert len(alone) + repeated.count() == len(keys) + len(again)
    assert len(alone) > 0.95 * len(keys)  # only neighbours of a repeated key go with it


def test_reducing_in_place_gives_the_same_rows(spark):
    entries = _entries(spark, 1, 1, range(30))
    for wide in (False, True):
        assert _bag(silver.build_playlist_tracks_in_place(entries, wide)) == _bag(silver.build_playlist_tracks(entries, wide))


def test_merging_in_place_equals_upsert(spark):
    current = silver.build_playlist_tracks(_entries(spark, 2, 1, range(30)), wide=True)
    later = _entries(spark, 3, 2, range(20, 45))
    expected = merge.upsert(current, silver.build_playlist_tracks(later, wide=True), ["playlist_id", "position"])
    merged = silver.merge_playlist_tracks(current, later, wide=True)
    assert merged.columns == expected.columns and _bag(merged) == _bag(expected)


def test_rows_written_in_place_are_read_back(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = silver.build_playlist_tracks(_entries(spark, 4, 1, range(9)))
    lake.publish("silver", "playlist_tracks", Part(rows, "playlist_id", in_place=True))
    assert _bag(lake.read("silver", "playlist_tracks")) == _bag(rows)


def test_entries_of_their_own_are_not_moved(spark):
    """Of a delivery's entries without repeats, none reaches a shuffle."""
    entries = _entries(spark, 5, 1, range(30)).where("pid IS NOT NULL AND pos IS NOT NULL").dropDuplicates(["pid", "pos"])
    shared, _ = repeats.split(entries, repeats.repeated_keys([entries.select("pid", "pos")]), "pid", "pos")
    assert shared.isEmpty()


def test_erasing_leaves_the_other_rows_in_place(spark, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    rows = silver.build_playlist_tracks(_entries(spark, 6, 1, range(9)))
    lake.publish("silver", "playlist_tracks", Part(rows, "playlist_id"))
    written, write = [], Lake._write

    def noted(self, kept, parts, path):
        written.append(_in_place(kept))
        write(self, kept, parts, path)

    monkeypatch.setattr(Lake, "_write", noted)
    lake.erase("silver", "playlist_tracks", "playlist_id", spark.range(3).toDF("playlist_id"))
    assert written == [True]
    assert _bag(lake.read("silver", "playlist_tracks")) == _bag(rows.where("playlist_id IS NULL OR playlist_id >= 3"))


def test_streamed_entries_are_merged_in_place(spark, tmp_path, monkeypatch):
    """Two deliveries in one micro-batch, then a third; each is written by the tasks that hold the rows."""
    first = _entries(spark, 7, 1, range(9)).unionByName(_entries(spark, 8, 2, range(5, 12)))
    later = _entries(spark, 9, 3, range(7, 15))
    lake, written, write = Lake(spark, str(tmp_path)), [], Lake._write

    def noted(self, rows, parts, path):
        written.append(_in_place(rows))
        write(self, rows, parts, path)

    monkeypatch.setattr(Lake, "_write", noted)
    jobs.upsert_entry_batch(lake, first)
    jobs.upsert_entry_batch(lake, later)
    assert written == [True, True]
    assert _bag(lake.read("silver", "playlist_tracks")) == _bag(maintain.folded_entries(first.unionByName(later)))
