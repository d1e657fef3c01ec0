"""The quality rules' counts and their trusted texts against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import quality


def _counts(text):
    """word_chars, n_symbols, n_dup_lines"""
    text = text or ""
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (sum(map(len, re.findall(r"[^\x20\x09-\x0D]+", text))), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)))


def test_rule_counts_equal_plain_python(spark, odd_docs):
    random.seed(21)
    parts = ["a", "word ", "🙂", " ", "\n", "\n\n", "#", "<|>", "\t", "é", "\x0b", "same line\n", "\x85"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for table in (docs, odd_docs):
        for r in quality.judge_quality(table, [0.0] * quality.BUCKETS).collect():
            assert (r.word_chars, r.n_symbols, r.n_dup_lines) == _counts(r.text)


@pytest.mark.parametrize("most", [quality.MAX_BITMAPS, 0])
def test_trusted_documents_are_marked_exactly(spark, monkeypatch, most):
    monkeypatch.setattr(quality, "MAX_BITMAPS", most)  # 0: the join by id
    random.seed(22)
    ids = [None, 0, -1, -32_768, -32_769, 2 ** 40, *random.sample(range(200_000), 3000)]
    good = {i for i in ids if i is not None and random.random() < 0.4}
    docs = spark.createDataFrame([(i, str(i), True) for i in ids], "doc_id long, text string, number boolean")
    labels = [(i, int(i in good)) for i in ids if i is not None] + [(i + 1, None) for i in good] + [(None, 1)] + [(i, 1) for i in good]
    marked = quality.mark_trusted(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(marked) == len(ids) and {r.text for r in marked if r.trusted} == {str(i) for i in good}


def test_texts_do_not_move_to_find_trusted_ones(spark):
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    plan = quality.mark_trusted(docs, docs.withColumn("quality", F.lit(1)))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
