"""Token counts by source, language and tokenizer version, kept current by deltas.

A change feed says for each document what was counted before and what is counted now:
an insert has no old count, a delete no new one, a revision both. Each batch is summed to
one signed row per group and written once; the totals are the sum of all batches. So a
batch costs what it changes, not what the table holds, and a hot source is summed before
it is shuffled.

A batch has a number. Its rows are written to a new folder that counts only once Spark has
committed it, and a batch that is already committed is not added again, so a stopped or
repeated load leaves the totals right.

Defined cases: NULL groups are groups of their own. A NULL count is no count on that side.
Repeated change rows count as often as they are there. An empty batch commits without rows.
"""

from __future__ import annotations

import base64
import uuid

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import PATTERN
from strata.sources.lake import child_dirs, is_complete

GROUP = ("source", "lang", "tokenizer_version")
DELTA = "source string, lang string, tokenizer_version string, documents long, tokens long"


def count_tokens(text: Column, spark: SparkSession, rank_file: bytes) -> Column:
    """Number of byte-level BPE tokens of each text; NULL has none."""
    shared = spark.sparkContext.broadcast(rank_file)  # one vocabulary, a few MB at most
    made = {}

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not made:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, shared.value.splitlines())}
            made["encode"] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                               special_tokens={}).encode_ordinary
        return pa.array([len(made["encode"](t.as_py() or "")) for t in texts], pa.int64())

    return count(text)


def summed_changes(changes: DataFrame) -> DataFrame:
    """One signed row per group from ``changes`` with the group columns, ``old_tokens`` and ``new_tokens``."""
    old, new = F.col("old_tokens"), F.col("new_tokens")
    return (changes.groupBy(*GROUP)
                   .agg((F.count(new) - F.count(old)).alias("documents"),
                        F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("long").alias("tokens")))


def committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that counts for each committed batch."""
    found = {}
    for name in sorted(child_dirs(spark, path), reverse=True):
        number, _, _ = name.removeprefix("batch-").partition("-")
        if number.isdigit() and is_complete(spark, f"{path}/{name}"):
            found[int(number)] = f"{path}/{name}"
    return found


def commit_batch(spark: SparkSession, path: str, batch: int, changes: DataFrame) -> bool:
    """Add a batch of changes to the rollup under ``path``; False if it was already there."""
    if batch in committed_batches(spark, path):
        return False
    summed_changes(changes).write.parquet(f"{path}/batch-{batch}-{uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens per group after all committed batches; groups that are empty again are left out."""
    batches = committed_batches(spark, path)
    deltas = spark.read.schema(DELTA).parquet(*batches.values()) if batches else spark.createDataFrame([], DELTA)
    return (deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                  .where("documents != 0 OR tokens != 0"))
