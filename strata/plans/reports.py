"""Reports on the lake: storage formats, footprint, samples and format copies.

All of them are Spark jobs over the stored files: the footprint lists files
with the ``binaryFile`` source (file contents are never read), samples are
top-k reads per table, and a copy is compared with its source as multisets
in one aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas as S
from strata.operators.compare import compare_multisets
from strata.plans import builds, gold
from strata.sources.lake import Lake, new_work_path, publish_snapshot, qualified, read_snapshot

LAKE_TABLES = [
    ("silver", "song_info", ["track_uri"]),
    ("silver", "album_info", ["album_uri"]),
    ("silver", "artist_info", ["artist_uri"]),
    ("silver", "playlist_info", ["playlist_id"]),
    ("silver", "playlist_tracks", ["playlist_id", "position"]),
    ("gold", "playlist_info", ["playlist_id"]),
    ("gold", "playlist_tracks", ["playlist_id", "position"]),
]


# --- format comparison --------------------------------------------------------------

def store_and_count(spark: SparkSession, table: DataFrame, location: str,
                    formats: tuple[str, ...] = ("json", "parquet")) -> DataFrame:
    """Write ``table`` once per format, then load each copy under the table's
    schema and count it: rows (format, rows). Each copy is published as the
    next snapshot of ``{location}/{format}``, which replaces an earlier copy
    for readers without deleting anything."""
    counts = None
    for fmt in formats:
        folder = f"{location.rstrip('/')}/{fmt}"
        n = publish_snapshot(spark, table, folder, fmt)
        loaded = read_snapshot(spark, folder, n, fmt, table.schema)
        c = loaded.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(fmt).alias("format"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def format_comparison(spark: SparkSession, base_dir: str, location: str | None = None) -> DataFrame:
    summary = gold.gold_playlist_info(spark, base_dir, 1)
    return store_and_count(spark, summary, location or new_work_path(spark, "formats"))


FORMAT_COMPARISON_SQL = (
    f"WITH s AS ({gold.GOLD_PLAYLIST_INFO_SQL}) "
    "SELECT 'json' AS format, COUNT(*) AS rows FROM s "
    "UNION ALL SELECT 'parquet', COUNT(*) FROM s")


# --- storage footprint --------------------------------------------------------------

def storage_footprint_of(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per (layer, table) under a lake root. Names starting
    with '_' or '.' (commit markers, checksums, manifests) are not counted:
    the file source skips them while listing."""
    rel = "^" + re.escape(qualified(spark, root)) + "/([^/]+)/([^/]+)/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length"))
    return (files.select(F.regexp_extract("path", rel, 1).alias("layer"),
                         F.regexp_extract("path", rel, 2).alias("table_name"), "length")
                 .where(F.col("layer") != "")
                 .groupBy("layer", "table_name")
                 .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def storage_footprint(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_path(spark, "lake")
    builds.initial_load(spark, base_dir, root)
    return storage_footprint_of(spark, root)


# --- samples of every table -----------------------------------------------------------

_SAMPLE_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_json", T.StringType()),
])


def inspect_lake(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of each of the seven tables, first by key (NULLs
    first), as JSON objects; a table that cannot be read gives one error row
    and the others are still sampled."""
    lake = Lake(spark, root)
    rows = []
    for layer, table, keys in LAKE_TABLES:
        try:
            df = lake.read(layer, table)
            top = (df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
                     .select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})))
            # The n rows are read here, so that a damaged data file shows in this table only.
            rows += [(layer, table, i, "ok", r[0]) for i, r in enumerate(top.collect(), start=1)]
        except Exception:  # a missing or unreadable table is reported, not raised
            rows.append((layer, table, 0, "error", None))
    return spark.createDataFrame(rows, _SAMPLE_SCHEMA)


# --- format conversion ------------------------------------------------------------------

def convert_tables(spark: SparkSession, lake: Lake, target_root: str, fmt: str = "json",
                   tables: tuple[str, ...] = tuple(S.SILVER_SCHEMAS)) -> DataFrame:
    """Copy silver tables into another format at a new root and verify each
    copy read back under the declared schema: equal row counts and the same
    multiset of rows with the same column types."""
    target = Lake(spark, target_root, fmt)
    parts = []
    for t in tables:
        schema = S.SILVER_SCHEMAS[t]
        src = lake.read("silver", t)
        target.publish("silver", t, src)
        copy = target.read("silver", t, schema=schema)
        same_types = [f.dataType for f in src.schema.fields] == [f.dataType for f in schema.fields]
        parts.append(compare_multisets(src, copy).select(
            F.lit(t).alias("table_name"), "source_rows", "copy_rows",
            ((F.col("differing") == 0) & F.lit(same_types)).alias("same_content")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def convert_lake_format(spark: SparkSession, base_dir: str, fmt: str = "json",
                        root: str | None = None) -> DataFrame:
    root = root or new_work_path(spark, "lake")
    builds.initial_load(spark, base_dir, root)
    return convert_tables(spark, Lake(spark, root), f"{root.rstrip('/')}-{fmt}", fmt)
