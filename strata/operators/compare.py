"""Comparing two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_multisets(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows of ``a``, rows of ``b``, and how many rows the two
    multisets differ by. Both sides are tagged and grouped by every column
    (NULLs equal) in a single aggregation, with counts combined map-side."""
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
               .unionByName(b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_a").alias("na"), F.sum("_b").alias("nb"))
    return per_row.agg(F.coalesce(F.sum("na"), F.lit(0)).cast("long").alias("source_rows"),
                       F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias("copy_rows"),
                       F.coalesce(F.sum(F.abs(F.col("na") - F.col("nb"))), F.lit(0))
                       .cast("long").alias("differing"))
