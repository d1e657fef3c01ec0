"""Operators on whole tables against plain Python versions. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm import mixing, token_rollup, url_filter, vector_search
from strata.sources.lake import new_work_path


def test_mix_meets_its_targets(spark, odd_docs):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(0, 40)), ["a", "b", None][min(int(rng.integers(0, 9)), 2)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = {s: sum(t.count("w") for _, t, x in rows if x == s) for s in ("a", "b", None)}
    weight, most = {"a": 3, "b": 1, None: 2}, {s: 2 * n for s, n in size.items()}
    full, budget = set(), 1.5 * sum(size.values())
    while True:  # fill up, one source after the other
        rest = budget - sum(most[s] for s in full)
        target = {s: most[s] if s in full else rest * w / sum(weight[x] for x in weight if x not in full)
                  for s, w in weight.items()}
        over = {s for s in target if target[s] > most[s]}
        if not over:
            break
        full |= over
    taken = {}
    mixed = mixing.mix_documents(docs).collect()
    for r in mixed:
        taken[r.source] = taken.get(r.source, 0) + r.text.count("w")
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert sorted(mixed, key=repr) == sorted(mixing.mix_documents(docs.repartition(5)).collect(), key=repr)
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_documents(odd_docs.limit(0)).count() == 0


def test_mix_keeps_columns_named_like_its_own(spark):
    names = ["place", "repeats", "below", "size", "document", "_copy"]
    docs = spark.createDataFrame([(i, "one two", "a", *[f"{n}{i}" for n in names]) for i in range(50)],
                                 ["doc_id", "text", "source", *names])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == {tuple(r) for r in docs.collect()}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 24))
    vectors[50:60] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (920, [0.0] * 24), (940, [None] + [1.0] * 23), (960, [float("nan")] * 24), (980, [float("inf")] * 24)]
    index = vector_search.index_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"))
    found = vector_search.nearest(index, index.where("vec_id % 20 = 0"), k=7, block=150).orderBy("query_id", "rank")
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert len(got) == 30
    right = 0
    for q, near in got.items():
        score = (vectors * vectors[q]).sum(axis=1)
        right += len(set(near) & {i for i in np.lexsort((np.arange(600), -score)) if i != q and score[i] >= np.sort(
            np.delete(score, q))[-7]})
    assert right >= 0.99 * 7 * 30


def test_url_rules_and_trees(spark):
    urls = [("http://a.com/x", "com/", "allow"), ("http://www.Example.COM/en/1?q=/", "www.example.com/en/", "allow"),
            ("https://m.example.com/en/2", "example.com/en/", "block"), ("ftp://x.net/es/", "net/es/", "block"),
            ("http://notexample.com/en/", "com/", "allow"), ("http://a.com", None, None), ("no url", None, None),
            (None, None, None), ("http://x.org/en/1", None, None)]
    df = spark.createDataFrame([(i, u) for i, (u, _, _) in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(df).collect()}
    for i, (_, rule, verdict) in enumerate(urls):
        assert got[i].rule == rule and got[i].verdict in ([verdict] if verdict else ["allow", "block"])
    assert (got[1].host, got[1].path) == ("www.example.com", "/en/1") and (got[7].host, got[7].path) == ("", "")
    assert url_filter.judge_urls(df.limit(0)).count() == 0


def test_url_verdicts_replace_columns_of_their_names_only(spark):
    urls = spark.createDataFrame([("http://a.com/x", "old", "kept", 5, "l"), ("http://a.net/es/", "old", "kept", 6, "m")],
                                 "address string, host string, url string, _found int, label string")
    got = url_filter.judge_urls(urls, "address")
    assert got.columns == ["address", "url", "_found", "label", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, got.collect())) == [("http://a.com/x", "kept", 5, "l", "a.com", "/x", "com/", "allow"),
                                                 ("http://a.net/es/", "kept", 6, "m", "a.net", "/es/", "net/es/", "block")]


def test_url_trees_judge_hosts_that_they_never_saw(spark):
    random.seed(3)
    rows = []
    for i in range(600):  # unwanted urls have long runs of digits and many parameters
        host, unwanted = f"{random.choice(['shop', 'news', 'blog'])}{i % 60}.org", i % 3 == 0
        end = f"{random.getrandbits(60)}?a={i}&b=2&c={random.getrandbits(40)}" if unwanted else random.choice(["about", "a/b", "x?p=1"])
        rows.append((f"http://{host}/{end}", int(unwanted), i % 60 < 40))
    urls = url_filter.split_url(spark.createDataFrame(rows, "url string, label int, known boolean"))
    suffixes = url_filter.suffix_counts(urls.withColumn("_found", url_filter.fitting_rule()))
    trees = url_filter.fit_trees(urls.where("known"), suffixes)
    held_out = trees.transform(url_filter.prepared(urls.where("NOT known"), suffixes)).select("label", "_blocked").collect()
    right = sum(r.label == r._blocked for r in held_out) / len(held_out)
    assert right > 0.95 > max(sum(r.label == c for r in held_out) for c in (0, 1)) / len(held_out)


def test_url_suffixes_are_counted_over_all_urls(spark):
    urls = ["http://a.org/x", "http://b.org/y", "http://a.net/es/", "http://a.net/other", "http://a.com/", None]
    parts = url_filter.split_url(spark.createDataFrame([(u,) for u in urls], "url string"))
    found = url_filter.suffix_counts(parts.withColumn("_found", url_filter.fitting_rule())).collect()
    assert {r[0]: (r[1], round(r[2], 3)) for r in found} == {"org": (2, 0.5), "net": (2, 0.667), "com": (1, 0.333), "": (1, 0.5)}


def test_rollup_equals_a_recount_and_ignores_repeated_batches(spark):
    path = new_work_path(spark, "test-rollup")
    columns = "source string, lang string, tokenizer_version string, old_tokens long, new_tokens long"
    first = [("a", "en", "v1", None, 5), ("a", "en", "v1", None, 7), (None, "en", "v1", None, 2), ("b", "de", "v1", None, 0)]
    second = [("a", "en", "v1", 5, 6), ("a", "en", "v1", 7, None), (None, "en", "v1", 2, None), ("c", None, "v2", None, 1)]
    assert token_rollup.token_totals(spark, path).count() == 0
    assert token_rollup.commit_batch(spark, path, 1, spark.createDataFrame(first, columns))
    for expected in (True, False):
        assert token_rollup.commit_batch(spark, path, 2, spark.createDataFrame(second, columns)) is expected
    assert sorted(map(tuple, token_rollup.token_totals(spark, path).collect()), key=repr) == sorted(
        [("a", "en", "v1", 1, 6), ("b", "de", "v1", 1, 0), ("c", None, "v2", 1, 1)], key=repr)
    spark.createDataFrame([(1,)], "x int").select(F.lit(1)).write.mode("append").parquet(f"{path}/other")
    assert token_rollup.commit_batch(spark, path, 3, spark.createDataFrame([], columns))
