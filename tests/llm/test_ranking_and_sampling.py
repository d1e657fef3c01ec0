"""Text classifier, importance resampling and lexical search against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import importance, lexical_search, text_classifier

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    random.seed(7)
    common = ["The", "house", "naïve", "Ä", "river-bank", "漢字", "x1", "and", "old", "tree's", "İ", "ends."]
    found = [" ".join(random.choices(common, k=random.randint(0, 60))) for _ in range(150)]
    return [*found, *found[:20], found[3] * 30, None, "", " \n", "\x1c\x85 one\x00two"]


def test_interned_ngrams_keep_their_counts():
    random.seed(8)
    grams = [str(random.randrange(300)).encode() for _ in range(5000)]
    slots, want = importance.Slots(grams), Counter(grams)
    assert [slots.count[s] for s in slots.of] == [want[g] for g in grams]
    assert [slots.bucket[s] for s in slots.of] == [zlib.crc32(g) % importance.BUCKETS for g in grams]
    assert len(slots.taken) == len(want) and importance.Slots([]).bucket_counts().sum() == 0


def test_ngrams_with_one_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"aa", b"bb", b"aa", b"cc", b"a", b"bb", b"aa"]
    slots = importance.Slots(grams)
    assert [slots.count[s] for s in slots.of] == [3, 2, 3, 1, 1, 2, 3]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, texts, longest):
    def grams(text):
        words = _words(text)
        return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def bucket(gram):
        return zlib.crc32(gram.encode()) % 10_000

    target = ["old house and river", None, "漢字 漢字"]
    raw, wanted = (Counter(bucket(g) for t in side for g in grams(t)) for side in (texts, target))
    s_all, t_all = raw.total(), wanted.total()
    rows = []
    for i, text in enumerate(texts):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((raw[b] + 1) * (t_all + 10_000))))
                 for b in map(bucket, grams(text))]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(_words(text)), len(gains), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[:30 * len(able) // 100], start=1)}
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, score int, rank int")
    got = importance.resample(docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"),
                              percent=30, longest=longest)
    assert sorted(map(tuple, got.collect())) == [(*r, rank.get(r[0])) for r in rows]


def test_resampling_of_odd_and_empty_tables(spark, odd_docs):
    rows = importance.resample(odd_docs.unionByName(odd_docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))),
                               odd_docs.limit(0), percent=100).collect()
    assert len(rows) == 9 and [r.rank for r in rows if r.rank] == [1] and {r.weight for r in rows if not r.n_words} == {0}
    assert importance.resample(odd_docs.limit(0), odd_docs).count() == 0


def test_search_equals_brute_force(spark, texts, monkeypatch):
    items = [(5, "old HOUSE, house!"), (1, "漢字 x1 x1"), (2, None), (3, "nowhere"), (None, "two"), (1, "ends"), (4, "the and")]
    found = {i: Counter(_words(t)) for i, t in enumerate(texts)}
    n_docs, length = sum(1 for c in found.values() if c), sum(c.total() for c in found.values())
    held = Counter(w for c in found.values() for w in c)
    want = []
    for item in {i for i, _ in items}:
        terms, scored = {w for i, t in items if i == item for w in _words(t)}, []
        for doc, c in found.items():
            size = 10 + 90 * c.total() * n_docs // length
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                                * (10 ** 9 * c[w] // (1000 * c[w] + 8 * size)) for w in terms if c[w]), doc))
        want += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:4], start=1) if s < 0]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5)
    rows = spark.createDataFrame(items, "item_id long, text string")
    for size in (lexical_search.BLOCK_BYTES, 10):  # one automaton, then several
        monkeypatch.setattr(lexical_search, "BLOCK_BYTES", size)
        assert sorted(map(tuple, lexical_search.search_documents(docs, rows, k=4).collect()), key=repr) == sorted(want, key=repr)


def test_search_of_odd_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "Word, never")], "item_id long, text string")
    got = lexical_search.search_documents(odd_docs, items).collect()
    assert [(r.rank, r.doc_id) for r in got] == [(1, 3), (2, 3), (3, 6)]
    assert lexical_search.search_documents(odd_docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(odd_docs, items.limit(0)).count() == 0


def test_classifier_tells_held_out_texts_apart(spark, odd_docs):
    random.seed(9)
    parts = ["ro", "ta", "li", "ne", "mo", "su"]

    def text(kind):
        words = ["".join(random.choices(parts, k=random.randint(1, 4))) for _ in range(80)]
        return " ".join({"signs": [w + "%%" for w in words], "one": words[:1] * 80, "good": words}[kind])

    kinds = ["good", "good", "good", "signs", "one"] * 120
    docs = spark.createDataFrame([(i, text(k), 1.0) for i, k in enumerate(kinds)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(k == "good")) for i, k in enumerate(kinds) if i < 400], "doc_id long, quality int")
    for cut in (0.3, 0.5):
        model = text_classifier.learn_quality(docs, labels, cut)
        scored = text_classifier.score_quality(docs, model).where("doc_id >= 400").collect()
        right = sum((r.quality >= cut) == (kinds[r.doc_id] == "good") for r in scored)
        assert right >= 0.97 * len(scored)
    again = text_classifier.learn_quality(docs.repartition(7), labels, 0.5)
    assert (again.vectors == model.vectors).all() and again.shift == model.shift
    odd = text_classifier.score_quality(odd_docs, model)
    assert odd.columns == [*odd_docs.columns, "quality"]
    assert all((r.quality == 0) == (not (r.text or "").split()) for r in odd.collect())
    unlabelled = text_classifier.learn_quality(docs, labels.limit(0), 0.3)
    assert all(abs(r.quality - 0.3) < 1e-9 for r in text_classifier.score_quality(docs.limit(9), unlabelled).collect())


def test_classifier_stays_finite_on_long_and_lopsided_texts():
    random.seed(10)
    many = [f"w{random.randrange(10 ** 6)}" for _ in range(20_000)]
    texts = [("% " * (40_000 if i % 3 else 9) + " ".join(many[i * 900:][:9_000]), int(i % 2)) for i in range(20)] * 5
    model = text_classifier.train([(*text_classifier.feature_counts(t), label) for t, label in texts])
    assert abs(model.vectors).max() < 100 and abs(model.softmax).max() < 100
    far = text_classifier.Model(model.vectors, model.softmax * 1e9, 0.0)
    assert all(0 <= s <= 1 for s in text_classifier.text_scores([t for t, _ in texts[:20]], far))


def test_subwords_are_the_ngrams_of_each_word():
    words = ["a", "bcd", "é漢"]
    parts = [(i.tolist(), len(b)) for i, b in text_classifier.subwords(words)]
    # " a ", " bc", "bcd", "cd ", " é漢", "é漢 "; then " bcd", "bcd ", " é漢 "
    assert parts == [([0, 1, 2], 3), ([0, 1, 1, 1, 2, 2], 6), ([1, 1, 2], 3)]
