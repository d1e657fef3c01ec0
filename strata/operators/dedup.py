"""Repeatable de-duplication.

``first_by_order`` keeps one row per key: the first by an explicit ordering
of the other columns, ascending, NULLs last. Catalyst plans
``row_number() == 1`` with a partial ``WindowGroupLimit`` before the shuffle,
so a hot key is reduced to one row per input partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_key(c) -> Column:
    """A column name sorts ascending with NULLs last; a Column is taken as a
    complete sort expression (for example ``F.col("batch").desc()``)."""
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key (NULL is one more key value), the first by ``order``:
    column names sort ascending with NULLs last, Columns are sort expressions."""
    w = Window.partitionBy(*keys).orderBy(*[_sort_key(c) for c in order])
    return (df.withColumn("_keep_rank", F.row_number().over(w))
              .where(F.col("_keep_rank") == 1)
              .drop("_keep_rank"))


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; ties are broken by every other column in table order,
    so the same input in any row order gives the same rows."""
    others = [c for c in df.columns if c not in keys]
    return first_by_order(df, keys, others)


def distinct_with_count(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows over all columns (NULLs equal) with how often each occurs.
    The count is combined map-side before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
