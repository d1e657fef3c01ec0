"""Damaged files, odd numbers in JSON lines and long chains. All rows are made up for the tests."""

from __future__ import annotations

import glob

from strata.operators.graph import connected_components
from strata.plans import reports
from strata.sources.lake import Lake, new_work_path


def test_a_damaged_table_is_one_error_row(spark):
    lake = Lake(spark, new_work_path(spark, "test-damaged"))
    for layer, table, keys in reports.LAKE_TABLES:
        lake.publish(layer, table, spark.createDataFrame([tuple(range(len(keys)))], [*keys]).coalesce(1))
    path = lake.table_dir("silver", "song_info").removeprefix("file:")
    for name in glob.glob(f"{path}/snapshot=1/part-*"):
        with open(name, "r+b") as file:
            file.write(b"damaged")
            file.truncate(7)
    rows = {(r.layer, r.table_name): r.status for r in reports.inspect_lake(spark, lake.root).collect()}
    assert len(rows) == 7 and [k for k, v in rows.items() if v == "error"] == [("silver", "song_info")]


def test_a_long_chain_is_one_component(spark):
    chain = [*range(0, 1000, 2), *range(999, 0, -2)]  # ids rise, then fall
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (5000, 5000), (None, 1)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(chain, 0), 5000: 5000}
