"""Algebraic properties of the maintenance operators on generated tables,
and plan properties of the queries."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata import schemas as S
from strata.operators import merge
from strata.operators.dedup import dedup_by_key
from strata.plans import analytics, gold, maintain, quality, silver

KEYS = st.one_of(st.none(), st.integers(1, 4))
TEXT = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
FLAG = st.one_of(st.none(), st.booleans())
ROW = st.tuples(KEYS, TEXT, TEXT, FLAG)
VERSION = st.lists(ROW, max_size=6)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _one_per_key(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    return list(seen.values())


def _table(spark, rows):
    return spark.createDataFrame(_one_per_key(rows), S.PLAYLIST_INFO)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(old=VERSION, new=VERSION)
def test_upsert_twice_equals_once(spark, old, new):
    o, n = _table(spark, old), _table(spark, new)
    once = merge.upsert(o, n, ["playlist_id"])
    assert _bag(merge.upsert(once, n, ["playlist_id"])) == _bag(once)


@SETTINGS
@given(versions=st.lists(VERSION, min_size=1, max_size=3))
def test_fold_equals_chained_upserts(spark, versions):
    tables = [_table(spark, v) for v in versions]
    chained = tables[0]
    for t in tables[1:]:
        chained = merge.upsert(chained, t, ["playlist_id"])
    stacked = None
    for b, t in enumerate(tables, start=1):
        s = t.selectExpr(f"{b} AS batch", "*")
        stacked = s if stacked is None else stacked.unionByName(s)
    folded = merge.fold_batches(stacked, ["playlist_id"], maintain.PLAYLIST_COLUMNS)
    assert _bag(folded.select(*S.PLAYLIST_INFO.fieldNames())) == _bag(chained)


@SETTINGS
@given(base=VERSION, fixes=st.lists(st.tuples(st.integers(1, 5), TEXT, FLAG), max_size=5))
def test_patch_keeps_keys_and_count(spark, base, fixes):
    b = _table(spark, base)
    f = spark.createDataFrame([(i, k, n, c, 1, None) for i, (k, n, c) in enumerate(fixes)],
                              S.PLAYLIST_FIXES)
    out = merge.patch_rows(b, f, ["playlist_id"], ["playlist_name", "collaborative"])
    assert sorted((r.playlist_id for r in out.collect()), key=repr) == \
        sorted((r.playlist_id for r in b.collect()), key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, st.integers(0, 2), TEXT), max_size=12))
def test_dedup_is_key_unique_and_order_free(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, p bigint, v string")
    a = dedup_by_key(df, ["k", "p"])
    b = dedup_by_key(df.repartition(3).orderBy("v"), ["k", "p"])
    keys = [(r.k, r.p) for r in a.collect()]
    assert len(keys) == len(set(keys))
    assert _bag(a) == _bag(b)


PURE_QUERIES = [
    silver.silver_playlist_info, silver.silver_playlist_tracks, silver.silver_song_info,
    silver.silver_album_info, silver.silver_artist_info, gold.gold_playlist_info,
    gold.gold_playlist_tracks, gold.gold_listing_unreduced_counts,
    maintain.fold_entry_deliveries, maintain.playlist_state_with_fixes, maintain.rename_playlist,
    maintain.playlist_history, maintain.merge_song_dim, maintain.upsert_entries,
    quality.validate_entry_feed, quality.validate_playlist_feed, quality.late_playlist_records,
    analytics.gold_current_tracks, analytics.top_tracks_by_playlists, analytics.artist_reach,
    analytics.playlist_duration_stats, analytics.duplicate_playlists, analytics.delivery_growth,
    
]


@pytest.mark.parametrize("fn", PURE_QUERIES, ids=lambda f: f.__name__)
def test_plan_has_no_cartesian_product_or_row_udf(spark, data_root, fn):
    df = fn(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_feed_filters_reach_the_scan(spark, data_root):
    df = silver.silver_playlist_tracks(spark, os.path.join(data_root, "sf0.001"), 2)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(batch), EqualTo(batch,2)]" in plan
    assert "track_name" in plan.split("ReadSchema:")[1]
    song = silver.silver_artist_info(spark, os.path.join(data_root, "sf0.001"))
    read = song._jdf.queryExecution().executedPlan().toString().split("ReadSchema: ")[1]
    assert "duration_ms" not in read.split("\n")[0]


@SETTINGS
@given(old=VERSION, new=VERSION)
def test_upsert_strategies_agree(spark, old, new):
    o, n = _table(spark, old), _table(spark, new)
    shuffled = merge.upsert(o, n, ["playlist_id"], strategy="shuffle")
    broadcast = merge.upsert(o, n, ["playlist_id"], strategy="broadcast")
    assert _bag(broadcast) == _bag(shuffled)


def test_upsert_leaves_the_join_to_the_optimizer(spark, data_root):
    from strata.plans import maintain as m
    base = os.path.join(data_root, "sf0.001")
    df = m.upsert_entries(spark, base)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" in plan and "BroadcastExchange" not in plan and "LeftAnti" not in plan
