"""Song ids, title words and related artists against plain Python, and on rows written by hand for the tests."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from fractions import Fraction

import pytest

from compare import rows_of_sql
from strata.plans import associations, maintain
from strata.plans import sqltext as Q


def _normalised(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).lower()).strip()


def test_ids_of_one_song_by_hand(spark):
    songs = [("b", "Café  del Mar", 1, "x", "r1"), ("a", "café DEL mar ", 2, "y", "r1"), ("c", "CAFÉ DEL MAR", 1, "x", "r2"),
             ("d", " ", 1, "x", "r1"), ("e", "　", 1, "x", "r1"), ("f", "tie", 1, "x", "r1"), ("g", "Tie", 1, "x", "r1"), ("h", None, 1, "x", "r1")]
    counts = [("b", 2), ("a", 1), ("f", 3), ("g", 3)]
    found = associations.same_songs(spark.createDataFrame(songs, "track_uri string, song_name string, duration int, album_uri string, artist_uri string"),
                                    spark.createDataFrame(counts, "track_uri string, playlists long"))
    assert sorted(map(tuple, found.collect())) == [("a", "b", 2, 1), ("b", "b", 2, 2), ("f", "f", 2, 3), ("g", "f", 2, 3)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_song_ids_and_title_words_equal_plain_python(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    held = defaultdict(set)
    for p, t in rows_of_sql(base, f"SELECT DISTINCT playlist_id, track_uri FROM ({Q.folded_entries('true')}) WHERE playlist_id IS NOT NULL AND track_uri IS NOT NULL"):
        held[p].add(t)
    playlists = defaultdict(int)
    for songs in held.values():
        for t in songs:
            playlists[t] += 1

    groups = defaultdict(list)
    for t, name, artist in rows_of_sql(base, f"SELECT track_uri, song_name, artist_uri FROM ({maintain.MERGE_SONG_DIM_SQL})"):
        if name and artist and _normalised(name):
            groups[artist, _normalised(name)].append(t)
    want = [(t, min(ids, key=lambda i: (-playlists[i], i)), len(ids), playlists[t]) for ids in groups.values() if len(ids) > 1 for t in ids]
    assert sorted(map(tuple, associations.same_song_ids(spark, base).collect())) == sorted(want)

    titled = defaultdict(set)
    names = {p: n for p, n in rows_of_sql(base, f"SELECT playlist_id, playlist_name FROM ({maintain.PLAYLIST_STATE_WITH_FIXES_SQL})") if p in held and n}
    everyone = len([1 for p, in rows_of_sql(base, f"SELECT playlist_id FROM ({maintain.PLAYLIST_STATE_WITH_FIXES_SQL}) WHERE playlist_name IS NOT NULL") if p in held])
    total = defaultdict(int)
    for p, name in names.items():
        for word in set(_normalised(name).split(" ")) - {""}:
            titled[word].add(p)
    for p, in rows_of_sql(base, f"SELECT playlist_id FROM ({maintain.PLAYLIST_STATE_WITH_FIXES_SQL}) WHERE playlist_name IS NOT NULL"):
        for t in held.get(p, ()):
            total[t] += 1
    want = []
    for word, ps in titled.items():
        together = defaultdict(int)
        for t in (t for p in ps for t in held[p]):
            together[t] += 1
        order = sorted((t for t, n in together.items() if n >= 3), key=lambda t: (-Fraction(together[t], total[t]), -together[t], t))
        if len(ps) >= 5:
            want += [(word, i, t, together[t], total[t], round(together[t] / len(ps) / (total[t] / everyone), 9)) for i, t in enumerate(order[:10], start=1)]
    got = [(*r[:5], round(r.lift, 9)) for r in associations.title_word_songs(spark, base).collect()]
    assert sorted(got) == sorted(want)


def test_equal_fractions_tie_and_close_ones_do_not(spark):
    rows = [(999_999_998, 999_999_999), (999_999_997, 999_999_998), (1, 3), (333_333_333, 999_999_999), (5, 5)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(associations.exact_share(df.a, df.b)).collect()]
    assert got[2] == got[3] and got[0] > got[1] and got[4] == 10 ** 18
