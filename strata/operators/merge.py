"""Table maintenance: inserts, column-wise upserts, patches and folds.

None of these operators deletes a key, and a NULL never erases a value.
Keys are matched null-safely, so a NULL key is one more key value and
replaying an input is harmless (every operator here is idempotent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def insert_missing(base: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``base`` unchanged, plus the incoming rows whose key is not in
    ``base`` (taken whole). Both inputs must already be one row per key."""
    base_keys = base.select(*keys)
    new_rows = incoming.join(base_keys, _null_safe_on(incoming, base_keys, keys), "left_anti")
    return base.unionByName(new_rows.select(*base.columns))


def upsert(old: DataFrame, new: DataFrame, keys: Sequence[str],
           columns: Sequence[str] | None = None, strategy: str = "shuffle") -> DataFrame:
    """Column-wise upsert: one row per key of either side; each column takes
    the new value when it is not NULL, else the old one.

    ``strategy='shuffle'`` is one full outer join on null-safe keys, which
    adaptive execution may still turn into a better one. ``'broadcast'`` is for
    callers who know that the new keys are few: old rows they do not touch
    pass through a broadcast anti-join without moving, and only the touched
    old rows meet the new ones in the full outer join. ``'placed'`` is for keys
    without NULLs: a side already dealt out by them doesn't move again."""
    if strategy == "broadcast":
        new_keys = F.broadcast(new.select(*keys))
        touched = old.join(new_keys, _null_safe_on(old, new_keys, keys), "left_semi")
        untouched = old.join(new_keys, _null_safe_on(old, new_keys, keys), "left_anti")
        merged = upsert(touched, new, keys, columns, strategy="shuffle")
        return untouched.select(*merged.columns).unionByName(merged)
    if strategy not in ("shuffle", "placed"):
        raise ValueError("strategy must be 'shuffle', 'placed' or 'broadcast'")
    columns = [c for c in (columns or old.columns) if c not in keys]
    o, n = old.alias("o"), new.alias("n")
    on = _null_safe_on(o, n, keys) if strategy == "shuffle" else [F.col(f"o.{k}") == F.col(f"n.{k}") for k in keys]
    joined = o.join(n, on, "full")
    out = [F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}")).alias(k) for k in keys]
    out += [F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in columns]
    return joined.select(*out)


def fold_batches(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 order: str | Column = "batch") -> DataFrame:
    """Fold any number of stacked versions in one shuffle: per key and column,
    the value of the highest ``order`` where it is not NULL. Equals chaining
    ``upsert`` over the versions in order when each version is one row per key."""
    order_col = F.col(order) if isinstance(order, str) else order
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_col)).alias(c)
            for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def latest_patch(patch: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 order: str = "fix_id") -> DataFrame:
    """Collapse a corrections table to one row per key: per column the
    non-NULL value of the last correction in ``order``."""
    return fold_batches(patch, keys, columns, order)


def patch_rows(base: DataFrame, patch: DataFrame, keys: Sequence[str],
               columns: Sequence[str], order: str = "fix_id") -> DataFrame:
    """Update-only merge: corrections apply in ``order`` to base rows with
    their key; non-NULL values replace, NULLs change nothing, unknown keys
    add nothing. The result keeps exactly the base's keys and row count."""
    p = latest_patch(patch, keys, columns, order).alias("p")
    b = base.alias("b")
    cond = None
    for k in keys:
        c = F.col(f"b.{k}") == F.col(f"p.{k}")
        cond = c if cond is None else cond & c
    joined = b.join(p, cond, "left")
    out = []
    for c in base.columns:
        if c in columns:
            out.append(F.coalesce(F.col(f"p.{c}"), F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.col(f"b.{c}").alias(c))
    return joined.select(*out)


def update_where(df: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Set columns to values where ``condition`` holds; other rows, including
    those where the condition is NULL, are unchanged."""
    out = df
    for c, v in assignments.items():
        value = v if isinstance(v, Column) else F.lit(v)
        out = out.withColumn(c, F.when(condition, value).otherwise(F.col(c)))
    return out
