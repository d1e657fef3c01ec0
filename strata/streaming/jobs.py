"""Structured Streaming jobs that keep the lake current as deliveries land.

Deliveries land as Parquet files, one folder per delivery, one delivery
after another. Each job reads the folders (a path glob) as a file stream and, per micro-batch, merges
the new rows into a snapshot-versioned lake table with ``foreachBatch``.
Progress (which files were consumed) and window state live in the
checkpoint, so a job stopped at any point restarts where it left off. A
micro-batch that ran but was not committed is replayed on restart; every
merge here is idempotent, so the replay changes nothing. Only the buckets of a table that hold
a key of the micro-batch are written anew.

A micro-batch must hold whole deliveries (de-duplication keeps one row per
key within a delivery), which holds when each delivery is published before
the job is triggered, as with ``availableNow`` runs.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata import schemas as S
from strata.operators import merge
from strata.plans import gold, maintain, silver
from strata.sources.lake import Lake, Part


def _stream(spark: SparkSession, source_dir: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).parquet(source_dir)


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _upsert(lake: Lake, table: str, incoming: DataFrame, keys: list[str], bucket_key: str) -> None:
    """Upsert rows into a silver table, or start it with them."""
    if lake.exists("silver", table):
        lake.publish("silver", table, lake.change("silver", table, lake.latest("silver", table), bucket_key, incoming.select(bucket_key),
                                                  lambda current, within: merge.upsert(current, incoming, keys)))
    else:
        lake.publish("silver", table, Part(incoming, bucket_key))


def upsert_playlist_batch(lake: Lake, rows: DataFrame) -> None:
    """Fold one micro-batch of playlist records (whole deliveries, in batch
    order) into the stored silver playlist table."""
    incoming = maintain.fold_playlists(maintain.playlists_per_batch(rows))
    _upsert(lake, "playlist_info", incoming.select(*S.PLAYLIST_INFO.fieldNames()), ["playlist_id"], "playlist_id")


def upsert_entry_batch(lake: Lake, rows: DataFrame) -> None:
    """Fold one micro-batch of entries into the stored silver fact table. Only rows that share their key are moved."""
    if lake.exists("silver", "playlist_tracks"):
        part = lake.change("silver", "playlist_tracks", lake.latest("silver", "playlist_tracks"), "playlist_id",
                           rows.select(F.col("pid").alias("playlist_id")),
                           lambda current, within: silver.merge_playlist_tracks(current, rows, reduce=maintain.folded_entries))
    else:
        part = Part(silver.build_playlist_tracks_in_place(rows, reduce=maintain.folded_entries), "playlist_id")
    lake.publish("silver", "playlist_tracks", dataclasses.replace(part, in_place=True))


def refresh_gold_summary(lake: Lake, touched: DataFrame) -> None:
    """Recompute the gold summary only for the playlists a micro-batch
    touched and keep every other row, an incremental materialised view."""
    if not (lake.exists("silver", "playlist_info") and lake.exists("silver", "playlist_tracks")):
        return
    keys = touched.where(F.col("playlist_id").isNotNull()).distinct()
    pi = lake.read("silver", "playlist_info").join(keys, "playlist_id", "left_semi")
    pt = lake.read("silver", "playlist_tracks").join(keys, "playlist_id", "left_semi")
    fresh = gold.build_gold_playlist_info(pi, pt)
    if lake.exists("gold", "playlist_info"):
        lake.publish("gold", "playlist_info", lake.change(
            "gold", "playlist_info", lake.latest("gold", "playlist_info"), "playlist_id", keys,
            lambda current, within: current.join(keys, "playlist_id", "left_anti").unionByName(fresh)))
    else:
        lake.publish("gold", "playlist_info", Part(fresh, "playlist_id"))


def start_playlist_upsert(spark: SparkSession, source_dir: str, lake_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep silver playlist_info current from landed playlist deliveries."""
    lake = Lake(spark, lake_root)
    return _start(_stream(spark, source_dir, S.PLAYLIST_FEED),
                  lambda df, epoch: upsert_playlist_batch(lake, df), checkpoint, available_now)


def start_gold_summary(spark: SparkSession, playlist_dir: str, entry_dir: str, lake_root: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Playlist records and entries as one stream (a union of the two file
    streams), so one writer updates the lake. Per micro-batch each kind
    upserts its silver table, then the summary rows of every playlist the
    batch touched are recomputed. Entries of a playlist without a record stay
    in silver, so the playlist appears with all of them once its record lands."""
    lake = Lake(spark, lake_root)
    playlists = _stream(spark, playlist_dir, S.PLAYLIST_FEED).withColumn("_kind", F.lit("playlist"))
    entries = _stream(spark, entry_dir, S.ENTRY_FEED).withColumn("_kind", F.lit("entry"))
    both = playlists.unionByName(entries, allowMissingColumns=True)
    playlist_cols = S.PLAYLIST_FEED.fieldNames()
    entry_cols = S.ENTRY_FEED.fieldNames()

    def on_batch(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        p = df.where(F.col("_kind") == "playlist").select(*playlist_cols)
        e = df.where(F.col("_kind") == "entry").select(*entry_cols)
        if not p.isEmpty():
            upsert_playlist_batch(lake, p)
        if not e.isEmpty():
            upsert_entry_batch(lake, e)
        refresh_gold_summary(lake, df.select(F.col("pid").alias("playlist_id")))
        df.unpersist()

    return _start(both, on_batch, checkpoint, available_now)


def daily_edit_counts(stream: DataFrame, delay: str = "7 days") -> DataFrame:
    """Edits per UTC day and playlist, with a watermark of ``delay`` behind
    the newest edit time seen: rows for a day that ended at or before the
    watermark are dropped, and the state of such days is evicted."""
    return (stream.where(F.col("modified_at").isNotNull())
                  .withWatermark("modified_at", delay)
                  .groupBy(F.window("modified_at", "1 day").alias("day"), "pid")
                  .agg(F.count(F.lit(1)).alias("edits")))


def store_day_counts(lake: Lake, updated: DataFrame) -> None:
    """Replace the stored (day, playlist) counts the micro-batch updated."""
    rows = updated.select(F.col("day.start").alias("day_start"), "pid", "edits")
    _upsert(lake, "day_playlist_edits", rows, ["day_start", "pid"], "pid")


def start_edits_per_day(spark: SparkSession, source_dir: str, lake_root: str, checkpoint: str,
                        available_now: bool = True, delay: str = "7 days") -> StreamingQuery:
    lake = Lake(spark, lake_root)
    counts = daily_edit_counts(_stream(spark, source_dir, S.PLAYLIST_FEED), delay)
    w = (counts.writeStream.outputMode("update")
               .foreachBatch(lambda df, epoch: store_day_counts(lake, df))
               .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def edits_per_day(lake: Lake) -> DataFrame:
    """Per day: kept edits (repeats included) and distinct non-NULL playlists."""
    t = lake.read("silver", "day_playlist_edits")
    return t.groupBy("day_start").agg(F.sum("edits").alias("edits"),
                                      F.count("pid").alias("playlists"))
