"""Publishing several tables at once: every write is waited for, a failed
write raises and leaves no complete snapshot, and the table can be published
again afterwards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.sources.lake import Lake, new_work_path


def test_publish_many_waits_for_every_write_and_raises_a_failure(spark):
    lake = Lake(spark, new_work_path(spark, "publish-many"))
    good = spark.range(10)
    # The failure is made up for the test: one row raises inside the write job.
    bad = spark.range(10).select(
        F.when(F.col("id") == 3, F.raise_error(F.lit("failing write"))).otherwise(F.col("id"))
        .alias("id"))
    with pytest.raises(Exception, match="failing write"):
        lake.publish_many("silver", {"a": good, "b": bad, "c": good})
    assert lake.latest("silver", "a") == 1 and lake.latest("silver", "c") == 1
    assert lake.latest("silver", "b") is None
    again = lake.publish_many("silver", {"a": good, "b": good})
    assert again["a"] == 2 and lake.latest("silver", "b") == again["b"]
    assert sorted(r.id for r in lake.read("silver", "b").collect()) == list(range(10))
