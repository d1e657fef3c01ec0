"""Reading the raw input tables.

Each table is one Parquet dataset under a base directory, read under its
declared schema. Selecting one delivery is a filter on ``batch`` that Catalyst
pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S

_SCHEMAS = {
    "playlist_feed": S.PLAYLIST_FEED,
    "entry_feed": S.ENTRY_FEED,
    "taste_feed": S.ENTRY_FEED,
    "playlist_fixes": S.PLAYLIST_FIXES,
    "feed_lines": S.FEED_LINES,
    "deliveries": S.DELIVERIES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema, if it has one."""
    schema = _SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def playlist_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "playlist_feed")


def entry_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "entry_feed")


def taste_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries of playlists that follow a listener's taste, delivered like ``entry_feed``."""
    return read_table(spark, base_dir, "taste_feed")


def playlist_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "playlist_fixes")


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "deliveries")


def delivery(feed: DataFrame, d: int) -> DataFrame:
    """Rows of one delivery of a feed."""
    return feed.where(F.col("batch") == F.lit(d))


def delivery_numbers(spark: SparkSession, base_dir: str) -> list[int]:
    """Delivery numbers in order, from the delivery calendar (a table with one
    row per delivery)."""
    return [r[0] for r in deliveries(spark, base_dir).select("batch").orderBy("batch").collect()]
