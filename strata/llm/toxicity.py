"""Toxicity: a weighted lexicon found by Aho-Corasick in folded text.

Texts are lower-cased and folded first: accents, invisible signs and full-width forms go,
and look-alike letters of other scripts and digits or signs written for letters (``1d10t``,
``idіot``) match like the plain word. Where a word begins and ends is read off the text before digits and
signs are folded, so those beside a word don't hide it. The lexicon holds word beginnings with a weight each, learned from
labelled texts, words of fewer than ``MIN_STEM`` letters that only match whole, and exceptions: harmless words and phrases that contain one. A
text's evidence is the sum of the weights found, exceptions left out, over the
logarithm of its number of words. ``score = evidence / (evidence + cut)``, where the cut
separates the labelled texts best.

Learning reads at most ``MAX_LABELLED`` labelled texts. A word counts once for
each different word before it, so that a text with a thousand copies does not
make its own words look typical. Scoring reads every text whole, row by row;
the lexicon, which grows with the labelled texts only, travels with the tasks.

Defined cases: NULL and empty texts score 0. Without toxic labels, or without a
word typical of them, the lexicon is empty and every text scores 0. Repeated
rows score alike. Other columns, clashing names included, are carried along.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.sources.feeds import read_table

MAX_LABELLED = 8_000
MIN_EVIDENCE = 11.0  # log-likelihood ratio that a word must reach; chance gives e^-11
MIN_STEM = 4
MAX_STEM = 16

#: Cyrillic and Greek letters, digits and signs, each above the letter it is taken for.
LOOK_ALIKES = "авеіјкмнорѕстухԁɡαεικνορτυχ0134578@$!"
LETTERS = "abeijkmhopsctyxdgaeiknoptuxoieastbasi"
FOLD = str.maketrans(LOOK_ALIKES, LETTERS)

#: Soft hyphen, combining accents, zero-width signs, direction marks and variation selectors.
UNSEEN = re.compile("[\u00AD\u0300-\u036F\u200B-\u200F\u202A-\u202E\u2060-\u2064\uFE00-\uFE0F\uFEFF]")

#: Set phrases in which a word of the lexicon is not an insult.
EXCEPTIONS = ("trash can", "trash bin", "pond scum", "class clown", "clown fish", "sore loser")


@dataclass(frozen=True)
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    cut: float = 1.0


def plain(text: str) -> str:
    """Lower case, without accents, unseen signs and compatibility forms such as full-width letters."""
    return text.lower() if text.isascii() else UNSEEN.sub("", unicodedata.normalize("NFKD", text).lower())


def fold(text: str) -> str:
    return plain(text).translate(FOLD)


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.weights.items():
        found.add_word(stem, (len(stem), weight))
    for phrase in lexicon.exceptions:
        found.add_word(phrase, (len(phrase), None))
    if len(found):
        found.make_automaton()
    return found


def _ends_word(text: str, at: int) -> bool:
    """Whether no letter or digit follows, signs that may stand for letters left out: ``!`` often ends a sentence."""
    while text[at:at + 1] in ("@", "$", "!"):
        at += 1
    return not text[at:at + 1].isalnum()


def evidence(text: str | None, finder: ahocorasick.Automaton) -> float:
    """The weights of the lexicon's words in a text over the logarithm of its length."""
    if not text or not len(finder):
        return 0.0
    text, hits, harmless = plain(text), [], []
    for end, (size, weight) in finder.iter(text.translate(FOLD)):
        start = end - size + 1
        if start and text[start - 1].isalpha():
            continue
        if weight is not None and size < MIN_STEM and not _ends_word(text, end + 1):
            continue  # a short word counts whole only
        if weight is not None:
            hits.append((start, weight))
        elif _ends_word(text, end + 1):
            harmless.append((start, end))
    if harmless:
        hits = [h for h in hits if not any(a <= h[0] <= b for a, b in harmless)]
    return math.fsum(w for _, w in hits) / math.log(math.e + max(len(text.split()) - 1, 0))


def with_evidence(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> Column:
    """A column with the evidence of each text."""
    @F.arrow_udf("double")
    def measure(texts: pa.Array) -> pa.Array:
        finder = automaton(lexicon)
        return pa.array([evidence(t.as_py(), finder) for t in texts], pa.float64())

    return measure(docs[text_col])


def _word_contexts(batches):
    """(word, the word before it, toxic) of labelled texts, each once a slice."""
    for part in (part for batch in batches for part in W.slices(batch, batch.column("text"))):
        seen = set()
        for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
            words = "".join(c if c.isalpha() else " " for c in fold(text or "")).split()
            seen.update(zip(words, ["", *words], [toxic] * len(words)))
        columns = list(zip(*seen)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                          pa.array(columns[2], pa.int32())], ["word", "before", "toxic"])


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn weights, exceptions and the cut from texts with a 0/1 column ``toxic``."""
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
    words = (labelled.mapInArrow(_word_contexts, "word string, before string, toxic int").distinct()
                     .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
                     ).persist()
    all_bad, all_good = words.agg(F.sum("bad"), F.sum("good")).first()
    if not all_bad:
        words.unpersist()
        return Lexicon({}, exceptions)
    share = all_bad / (all_bad + (all_good or 0) + 1)
    n, bad, good = F.col("bad") + F.col("good"), F.col("bad"), F.col("good")
    # Twice-told surprise: how much likelier the split is for this stem's own toxic share than for the common one.
    gain = bad * F.log(bad / (n * share)) + F.when(good > 0, good * F.log(good / (n * (1 - share)))).otherwise(0)
    stems = (words.select("bad", "good", F.explode(F.transform(
                 F.sequence(F.lit(MIN_STEM), F.greatest(F.least(F.length("word"), F.lit(MAX_STEM)), F.lit(MIN_STEM))),
                 lambda k: F.substring("word", F.lit(1), k))).alias("stem"))
             .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where((bad > 0) & (bad >= 9 * good) & (gain >= MIN_EVIDENCE))
             .orderBy(bad.desc(), "stem").collect())
    found, longer = {r.stem: r for r in stems}, defaultdict(set)
    for row in stems:
        if len(row.stem) > MIN_STEM:
            longer[row.stem[:-1]].add(row.bad)
    # Of a stem and its beginnings that cover the same words, the longest stays; else the shortest.
    weights = {}
    for stem, row in found.items():
        if row.bad in longer[stem]:
            continue
        parent = next((found[stem[:k]] for k in range(MIN_STEM, len(stem)) if stem[:k] in found
                       and found[stem[:k]].bad > row.bad), None)
        if parent is None:
            weights[stem] = math.log((row.bad + 0.5) / (row.good + 0.5)) - math.log(share / (1 - share))
    harmless = (words.where((good > 1) & (good > bad))
                     .where(F.substring("word", 1, MIN_STEM).isin(sorted({s[:MIN_STEM] for s in weights})))
                     .orderBy(good.desc(), "word").collect()) if weights else []
    words.unpersist()
    benign = tuple(r.word for r in harmless if any(r.word[:k] in weights for k in range(1, len(r.word) + 1)))
    lexicon = Lexicon(weights, (*exceptions, *benign))
    rows = labelled.select(with_evidence(labelled, lexicon).alias("x"), "toxic").collect()  # MAX_LABELLED at most
    return Lexicon(weights, lexicon.exceptions, _best_cut([(r.x, r.toxic) for r in rows]))


def _best_cut(points: list[tuple[float, int]]) -> float:
    """The evidence at which toxic and other texts part with the fewest errors, halfway between two texts."""
    points = sorted(points)
    errors = least = sum(1 for _, toxic in points if not toxic)  # everything called toxic
    cut = points[0][0] / 2 if points else 1.0
    for i, (x, toxic) in enumerate(points):
        errors += 1 if toxic else -1
        above = points[i + 1][0] if i + 1 < len(points) else 2 * x + 1
        if errors < least and above > x:
            least, cut = errors, (x + above) / 2
    return max(cut, 1e-6)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each text."""
    found = with_evidence(docs, lexicon, text_col)
    return docs.withColumn("toxicity", found / (found + F.lit(lexicon.cut)))


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """(text, toxic) of at most ``limit`` labelled documents, those with the smallest id hashes."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels no lexicon is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with a lexicon learned from the labels that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_lexicon(labelled_texts(docs, labels)))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
