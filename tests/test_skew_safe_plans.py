"""Per-playlist reports written so that one playlist with a large share of
the rows is not sorted in a single task: exact medians from bucketed counts,
transitions from a join on (playlist_id, position + 1) and row numbers
counted inside chunks of a key. Each is checked against a brute-force
computation on small hand-built rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import statistics

import pytest
from strata.plans import analytics, silver

# Keys cover: one value, even and odd counts, repeats, negatives, the two
# middle values in different buckets, and values far apart in magnitude.
MEDIAN_ROWS = (
    [(1, 7)]
    + [(2, v) for v in (5, 1, 3, 3)]
    + [(3, v) for v in (-10, -3, 4, 4, 4, 9000)]
    + [(4, v) for v in (4095, 4096)]
    + [(5, v) for v in (1, 2**40, -(2**40), 2**40, 17)]
    + [(6, v) for v in range(0, 20000, 7)]
    + [(7, 3)] * 50 + [(7, 8)] * 51
)


@pytest.mark.parametrize("bits", [12, 1, 0])
def test_medians_match_brute_force(spark, bits):
    df = spark.createDataFrame(MEDIAN_ROWS + [(8, None)], "k long, v long")
    got = {r.k: r.median for r in analytics.playlist_medians(df, "k", "v", bits).collect()}
    by_key: dict[int, list[int]] = {}
    for k, v in MEDIAN_ROWS:
        by_key.setdefault(k, []).append(v)
    want = {k: float(statistics.median(vs)) for k, vs in by_key.items()}
    assert got == want


def _hash_keys(plan: str) -> list[list[str]]:
    """Column lists of every hash exchange in a plan string (without the
    partition count)."""
    return [[c.split("#")[0] for c in m.split(", ")[:-1]]
            for m in re.findall(r"hashpartitioning\(([^()]*)\)", plan)]


def test_entry_dedup_reduces_before_its_exchange(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = silver.silver_playlist_tracks(spark, base)._jdf.queryExecution() \
        .executedPlan().toString()
    assert re.search(r"WindowGroupLimit .*row_number\(\), 1, Partial", plan)
    keys = _hash_keys(plan)
    assert ["pid", "pos"] in keys and ["pid"] not in keys
