"""Text operators against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from sys import getsizeof

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from strata.llm import byte_bpe, chunks, license_scan, near_duplicates, quality, token_files, toxicity, words

SPACE = rb"[\x20\x09-\x0D]+"


def test_word_hashes_split_like_a_pattern():
    random.seed(1)
    texts = ["".join(random.choices("aB é漢-1 \n\t\x0b", k=random.randint(0, 60))) for _ in range(500)] + [None, "", "x" * 300_000]
    hashes, bounds = words.hashed_words(pa.array(texts), words.WHITE_SPACE)
    seen = {}
    for i, text in enumerate(texts):
        want = (text or "").encode().lower().split()
        got = hashes[bounds[i]:bounds[i + 1]].tolist()
        assert len(got) == len(want)
        assert all(seen.setdefault(w, h) == h for w, h in zip(want, got))
    assert len(set(seen.values())) == len(seen)


def test_bpe_equals_the_reference_tokenizer_and_decodes(spark, odd_docs):
    ranks = byte_bpe.read_ranks()
    pairs = byte_bpe.BytePairs(ranks)
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    random.seed(2)
    parts = [" ", "  ", "\n", "the", " ing", "é", "'ll", "12", "$$", "漢", "🙂", "\x1c", "\r\n", "A.", "<|endoftext|>"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(3000)] + ["ab" * 500]
    got = byte_bpe.ChunkEncoder(pairs.encode_chunks).encode(texts)
    assert [np.frombuffer(g, np.int32).tolist() for g in got] == [reference.encode_ordinary(t) for t in texts]
    encoded = byte_bpe.encode_documents(odd_docs, ranks)
    assert encoded.columns == ["doc_id", "tokens", "source", "lang", "n", "band", "size"]
    verified = byte_bpe.encode_documents(odd_docs, ranks, verify=True)
    assert verified.exceptAll(encoded).isEmpty() and encoded.exceptAll(verified).isEmpty()
    decoded = encoded.select("doc_id", byte_bpe.decode_tokens(F.col("tokens"), spark, ranks).alias("b")).distinct()
    assert {r.doc_id: bytes(r.b).decode() for r in decoded.collect()} == \
        {r.doc_id: r.text or "" for r in odd_docs.collect()}


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    path = f"{tmp_path}/tokens"
    token_files.write_token_files(odd_docs, path, token_files.read_tokenizer())
    files = token_files.with_starts(token_files.read_token_files(spark, path), spark, path)
    rows = sorted(files.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in odd_docs.collect())
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    assert all(r.tokens[-1] == token_files.END_ID and len(r.tokens) == r.n_tokens for r in rows)
    assert [r.doc_id for r in token_files.find_documents(spark, path, [4]).collect()] == [4]
    empty = f"{tmp_path}/none"
    token_files.write_token_files(odd_docs.limit(0), empty, token_files.read_tokenizer())
    assert token_files.read_token_files(spark, empty).count() == 0


def _covered(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(found, found[1:], found[2:]))
    return len(found), len({j for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for j in (i, i + 1, i + 2)})


def test_quality_counts_and_verdicts(spark, odd_docs):
    random.seed(3)
    common = ["the", "house", "stands", "near", "a", "river", "and", "old", "trees", "grow", "there", "since", "long"]
    good = [" ".join(random.choices(common, k=120)) for _ in range(40)]
    junk = [" ".join(w + random.choice(["***", "$$$"]) for w in random.choices(common, k=120)) for _ in range(10)]
    docs = spark.createDataFrame([*enumerate(good + junk)], "doc_id long, text string")
    ratios = quality.log_ratios(docs.where("doc_id < 20"), docs)
    judged = {r.doc_id: r for r in quality.judge_quality(docs, ratios).collect()}
    for i, text in enumerate(good + junk):
        assert (judged[i].n_words, judged[i].n_repeat_words) == _covered(text)
        assert judged[i].kept == (i < 40 and not judged[i].base_failed)
    odd = quality.judge_quality(odd_docs, ratios).collect()
    assert len(odd) == 8 and all((r.n_words, r.n_repeat_words) == _covered(r.text) for r in odd)
    assert not any(r.kept for r in odd)


def test_quality_scores_every_part_of_a_word(spark):
    texts = ["a bcd\n🙂🙂x", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(quality.ngrams_of(quality.words_of(F.col("text"))))
    assert [r[0] for r in found.collect()] == [[" a", " bc", "bcd", " 🙂🙂", "🙂🙂x"], []]
    random.seed(6)
    common = ["the", "house", "stands", "near", "river", "and", "old", "trees", "grow", "there", "since", "long"]
    good = [" ".join(random.choices(common, k=120)) for _ in range(40)]
    junk = [" ".join(random.choice(["***", "$$$"]) + w for w in random.choices(common, k=120)) for _ in range(10)]
    docs = spark.createDataFrame([*enumerate(good + junk)], "doc_id long, text string")
    judged = quality.judge_quality(docs, quality.log_ratios(docs.where("doc_id < 20"), docs)).collect()
    assert all((r.quality_score >= quality.MIN_SCORE) == (r.doc_id < 40) for r in judged)


def test_all_trusted_texts_count(spark):
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 20_400, 1).otherwise(0).alias("quality"))
    assert quality.trusted_texts(docs, labels.unionAll(labels)).count() == 20_400


def test_toxicity_separates_held_out_texts_and_folds_look_alikes(spark, odd_docs):
    random.seed(4)
    common = [a + b for a in "bdfgklmnprst" for b in ("aro", "eni", "olu", "ima")]

    def text(insult=None):
        found = random.choices(common, k=60)
        if insult:
            found[random.randrange(60)] = insult
        return " ".join(found)

    rows = [(text("zogblat" if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "zogblat" in lexicon.weights
    tests = [(text("zogblat"), 1), (text("Z0GBL4T"), 1), (text("zоgblаt"), 1), (text(), 0), (text("xzogblat"), 0)]
    scored = toxicity.score_toxicity(spark.createDataFrame(tests, "text string, toxic int"), lexicon).collect()
    assert [int(r.toxicity >= 0.5) for r in scored] == [t for _, t in tests]
    assert all(r.toxicity == 0 for r in toxicity.score_toxicity(odd_docs, lexicon).collect())
    harmless = toxicity.Lexicon({"trash": 5.0}, toxicity.EXCEPTIONS, 0.1)
    assert toxicity.evidence("a trash can", toxicity.automaton(harmless)) == 0
    assert not toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int")).weights


def test_toxicity_finds_short_insults_as_whole_words(spark):
    rows = [(f"w{chr(97 + i % 26)}ra {'zog' if i % 4 == 0 else 'zogaru'} m{chr(97 + i // 26)}lo", int(i % 4 == 0)) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    finder = toxicity.automaton(lexicon)
    assert "zog" in lexicon.weights
    assert toxicity.evidence("you Z0G!", finder) > 0 == toxicity.evidence("you zogaru, xzog", finder)


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    random.seed(5)
    texts = []
    for _ in range(12):
        base = [str(random.randrange(10_000)) for _ in range(random.choice([3, 40, 150]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(random.randrange(8)):
                copy[random.randrange(len(copy))] = str(random.randrange(10_000))
            texts.append(" ".join(copy))
    texts += [None, "", " "]
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").split()) else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    found = near_duplicates.near_duplicate_components(docs, shingle_words=4).collect()
    assert {r.id: (r.component, r.n_shingles) for r in found} == {i: (group[i], len(s)) for i, s in enumerate(sets)}
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 3, 4, 5]


def test_license_names_and_notices(spark, odd_docs):
    notice = license_scan.NOTICES[0][1]
    changed = notice.replace("free of charge", "wholly free of any charge")
    texts = ["x " * 30 + "The MIT-License and the apache license", "y " * 9 + changed + " z" * 9, "mit", None,
             "permission is hereby granted to nobody"]
    docs = spark.createDataFrame([*enumerate(texts)], "row long, text string")
    named = {r.row: [(n["at"], n["label"]) for n in r.names] for r in license_scan.name_places(docs).collect()}
    assert named == {0: [(31, "mit"), (35, "apache")], 1: [], 2: [], 3: [], 4: []}
    spans = [(r.row, r.label, r.first) for r in license_scan.find_notices(docs).collect()]
    assert spans == [(1, "mit", 9)]
    assert license_scan.find_notices(odd_docs.withColumnRenamed("doc_id", "row")).count() == 0


def test_every_license_paragraph_and_notice_is_found(spark):
    known = license_scan.all_notices()
    assert {label for label, _, _ in known} == {"mit", "apache", "gpl", "bsd", "mpl", "cc", *license_scan.CREATIVE_COMMONS}
    docs = spark.createDataFrame([(i, f"some words before {text} and after") for i, (_, text, _) in enumerate(known)],
                                 "row long, text string")
    found = {(r.row, r.label) for r in license_scan.find_notices(docs).collect()}
    assert [text for i, (label, text, _) in enumerate(known) if (i, label) not in found] == []
    # A paragraph may stand in two licenses, but a Creative Commons notice names exactly one.
    assert [known[i] for i, label in found if known[i][0].startswith("cc-") and known[i][0] != label] == []


def test_short_notices_need_every_word(spark):
    texts = {"released under the MIT Press imprint": [], "Released under the MIT licence.": ["mit"], "under the mozilla public gaze": [],
             "# SPDX-License-Identifier: MIT": ["mit"], "SPDX-License-Identifier: none": [],
             "This is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl"]}
    docs = spark.createDataFrame([*enumerate(texts)], "row long, text string")
    found = license_scan.find_notices(docs).select("row", "label").distinct().collect()
    assert [sorted(r.label for r in found if r.row == i) for i in range(len(texts))] == [*texts.values()]


def test_creative_commons_notices_are_told_apart(spark):
    texts = {"Licensed under CC BY-NC 4.0.": ["cc-by-nc"], "Licensed under CC BY 4.0": ["cc-by"], "CC-BY-NC-SA-3.0": ["cc-by-nc-sa"],
             "under the Creative Commons Attribution-NoDerivatives 4.0 International License": ["cc-by-nd"],
             "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"], "sent with cc by mail": []}
    docs = spark.createDataFrame([*enumerate(texts)], "row long, text string")
    found = license_scan.find_notices(docs).select("row", "label").distinct().collect()
    assert [sorted(r.label for r in found if r.row == i) for i in range(len(texts))] == [*texts.values()]


def test_parity_marks_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size, changed in ((1, 1), (40, 3), (150, 30), (5000, 900)):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.unique(np.concatenate((a[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64))))
        apart = sum(int(x).bit_count() for x in (near_duplicates.parity_marks(a)
                                                 ^ near_duplicates.parity_marks(b)).view(np.uint64))
        assert apart <= len(np.setxor1d(a, b))
        assert not (near_duplicates.parity_marks(a) ^ near_duplicates.parity_marks(a[::-1])).any()


def test_token_ids_equal_the_library_and_memory_stays_bounded(monkeypatch):
    definition = token_files.read_tokenizer()
    library = token_files.Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    random.seed(11)
    parts = [" ", "  ", "\n", "the", " ing", "é", "'ll", "12", "$$", "漢字", "🙂", "\x1c", "\r\n", "A.", "<|endoftext|>", "\xa0", "Ġ"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(3000)] + [None, "漢" * 900, "one two"]
    monkeypatch.setattr(chunks, "MAX_KNOWN_BYTES", 50_000)
    encoder = token_files._encoder.__wrapped__(definition)
    for i in range(0, len(texts), 100):
        found = encoder.encode(texts[i:i + 100])
        assert [np.frombuffer(g, np.int32).tolist() for g in found] == [
            library.encode(t or "", add_special_tokens=False).ids for t in texts[i:i + 100]]
        assert max(map(len, encoder.known)) <= chunks.MAX_KEPT and encoder.size < 150_000
        assert encoder.size == sum(100 + getsizeof(k) + getsizeof(v) for k, v in encoder.known.items())


def test_token_files_keep_document_order_when_tasks_spill(spark, tmp_path):
    docs = spark.range(30_000).select((F.col("id") * 7919 % 30_011).alias("doc_id"), F.lit("some words").alias("text"))
    settings, name = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().conf(), "spark.shuffle.spill.numElementsForceSpillThreshold"
    settings.set(name, "500")
    try:
        token_files.write_token_files(docs, f"{tmp_path}/tokens", token_files.read_tokenizer())
    finally:
        settings.remove(name)
    rows = token_files.with_starts(token_files.read_token_files(spark, f"{tmp_path}/tokens"), spark, f"{tmp_path}/tokens")
    found = rows.select("part", "doc_id", "file_start", "start", "n_tokens").toPandas()  # in the order of each file
    assert all(part.doc_id.is_monotonic_increasing and part.file_start.is_monotonic_increasing for _, part in found.groupby("part"))
    found = found.sort_values("start")
    assert found.doc_id.is_monotonic_increasing and found.start.tolist() == [0, *found.n_tokens.cumsum()[:-1]]
