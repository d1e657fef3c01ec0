"""Costly inputs are worked out once, however many steps read them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas as S
from strata.operators import graph
from strata.plans import associations, maintain, quality


def counted(df: DataFrame, column: str):
    """``df`` with an accumulator that counts how often a value of ``column`` is worked out."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def same(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(same, df.schema[column].dataType).asNondeterministic()(column)), seen


def test_rank_reads_edges_once(spark):
    edges = spark.createDataFrame([(i, j, 1.0) for i in range(6) for j in range(6) if i != j], "src int, dst int, weight double")
    edges, seen = counted(edges, "weight")
    ranks = graph.pagerank(edges)
    assert abs(ranks.agg(F.sum("r")).first()[0] - 1) < 1e-9
    assert seen.value == 30


def entries(spark):
    """Four playlists of the same twelve songs."""
    rows = [(p, i, f"trk:{i:02}", f"art:{i % 3}") for p in range(4) for i in range(12)]
    return counted(spark.createDataFrame(rows, "playlist_id long, position long, track_uri string, artist_uri string"), "track_uri")


def test_title_words_read_songs_once(spark):
    rows, seen = entries(spark)
    titles = spark.createDataFrame([(p, "gym") for p in range(4)], "playlist_id long, playlist_name string")
    found = associations.typical_songs(titles, rows.select("playlist_id", "track_uri"), min_playlists=4).collect()
    assert [(r.word, r.rank, r.track_uri, r.word_playlists) for r in found] == [("gym", i + 1, f"trk:{i:02}", 4) for i in range(10)]
    assert seen.value == 48


def feed(spark, keys, nullable: bool):
    """Entries of three deliveries with each of the keys, some delivered twice with another album."""
    rows = [(b, p, i, f"trk:{b}{i}" if b < 3 else None, "t", f"alb:{copy}", "a", "art:1", "n", "1000")
            for b in (1, 2, 3) for p, i in keys for copy in range(1 + (i == 1))]
    types = [T.StructField(f.name, f.dataType, nullable or f.name not in ("pid", "pos")) for f in S.ENTRY_FEED]
    return spark.createDataFrame(rows, T.StructType(types))


def test_folding_moves_entries_once(spark):
    rows = feed(spark, [(p, i) for p in range(3) for i in range(3)], nullable=False)
    plan = maintain.folded_entries(rows)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(pid#\d+L, pos#\d+L, ", plan) and plan.count("Exchange ") == 1


def test_folding_keeps_rows_without_a_whole_key(spark):
    rows = feed(spark, [(1, 0), (1, 1), (1, None), (None, 1), (None, None)], nullable=True)
    got = {(r.playlist_id, r.position): (r.track_uri, r.album_uri, r.duration) for r in maintain.folded_entries(rows).collect()}
    assert got == {(p, i): (f"trk:2{i}", "alb:0", 1000) for p, i in [(1, 0), (1, 1), (1, None), (None, 1), (None, None)]}


def test_distinct_entries_are_not_counted_before_they_move(spark, sf_small):
    plan = maintain.distinct_entry_rows(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(pid#\d+L, pos#\d+L, \d+\)[^\n]*\n[^\n]*Filter ", plan)


def test_validation_moves_entries_once(spark):
    rows = feed(spark, [(p, i) for p in range(3) for i in range(3)], nullable=False)
    playlists, calendar = spark.createDataFrame([(0,), (1,)], "pid long"), spark.createDataFrame([(b,) for b in (1, 2, 3)], "batch int")
    found = quality.entry_rule_counts(rows, playlists, calendar)
    exchanges = re.findall(r"hashpartitioning\(([^()]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert len([keys for keys in exchanges if "pos#" in keys]) == 1
    counts = {(r.batch, r.rule): r.rows for r in found.collect()}
    assert [counts[1, rule] for rule in ("null_key", "key_conflict", "orphan", "exact_repeat")] == [0, 6, 4, 0]
