"""Quality filter: plain text rules, then a likelihood ratio over hashed n-grams.

Each word gives all its character n-grams: every run of three characters of the
word with a space before it and any punctuation, which tells natural words from
runs of symbols wherever these stand. Two multinomials over these n-grams, hashed
into buckets, are counted: one from texts that are trusted to be good, one from
the whole raw corpus. A document's score is the mean over its n-grams of ``ln(p_trusted / p_raw)``. N-grams that
junk is made of are rare among trusted texts, so junk scores far below zero,
while ordinary texts of any length stay near it. Every document is compared
with one fixed threshold, so reruns decide alike.

All work is in DataFrame expressions. One pass over the corpus counts equal words, in all texts
and in trusted ones, and takes the n-grams of each different word once. Texts don't move for it:
the ids of trusted documents travel as bitmaps, one bit an id, as long as there are at most
``MAX_BITMAPS`` of them, enough for 5 * 10^8 neighbouring ids. Beyond that a join by id moves
the texts. The model is ``BUCKETS`` numbers, whatever the size of the corpus, so the scoring pass
carries it as a constant.

Defined cases: a NULL text has no words; a document without words fails the
word-count rule and scores 0. Repeated rows are judged alike, each by itself.
Without trusted texts all ratios are equal and only the rules decide. Columns
other than the id and the text take no part.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.feeds import read_table

BUCKETS = 1 << 13
MIN_SCORE = -1.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_BITMAPS = 1 << 14  # of 4 KB each
SPACE = r"[\x20\x09-\x0D]+"
#: Looks ahead, so that n-grams overlap. A word of one character gives that and the space. None starts inside a pair
#: of surrogates.
NGRAM = r"(?s)(?=([^\uDC00-\uDFFF][^ ][^ ]| [^ ](?![^ ])))"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The text's runs of anything but ASCII white space, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def ngrams_of(words: Column) -> Column:
    """All character n-grams of each word: its runs of three characters, the space before it included."""
    return F.regexp_extract_all(F.concat(F.lit(" "), F.array_join(words, " ")), F.lit(NGRAM), F.lit(1))


def bucket_of(ngram: Column) -> Column:
    return F.pmod(F.xxhash64(ngram), F.lit(BUCKETS)).cast("int")


def counted_ratios(texts: DataFrame, text_col: str = "text") -> list[float]:
    """A list with ``ln(p_trusted / p_raw)`` of every n-gram bucket, each count raised by one. In ``texts``, ``raw`` and
    ``good`` say how often a text counts on either side."""
    words = (texts.select(F.explode(words_of(F.col(text_col))).alias("word"), "raw", "good")
                  .groupBy("word").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")))
    found = (words.select(F.explode(ngrams_of(F.array("word"))).alias("ngram"), "raw", "good")
                  .groupBy(bucket_of(F.col("ngram")).alias("bucket")).agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")))
    every = texts.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"), F.lit(1).alias("raw"), F.lit(1).alias("good"))
    counts = found.unionByName(every).groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))
    whole = Window.partitionBy(F.lit(1))  # one row a bucket
    ratio = F.log(F.col("good") / F.sum("good").over(whole)) - F.log(F.col("raw") / F.sum("raw").over(whole))
    rows = counts.select("bucket", F.round(ratio, 6).alias("ratio")).collect()
    return [r.ratio for r in sorted(rows)]


def log_ratios(trusted: DataFrame, raw: DataFrame, text_col: str = "text") -> list[float]:
    """The ratios of two tables of texts."""
    return counted_ratios(raw.select(text_col, F.lit(1).alias("raw"), F.lit(0).alias("good")).unionByName(
        trusted.select(text_col, F.lit(0).alias("raw"), F.lit(1).alias("good"))), text_col)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds at least twice."""
    def covered(starts: Column) -> Column:
        # Neighbouring windows share words: each start adds the words up to the next start, three at most.
        return F.aggregate(F.transform(starts, lambda p, i: F.least(
            F.coalesce(F.get(starts, i + 1) - p, F.lit(3)), F.lit(3))), F.lit(0), lambda a, b: a + b)

    def repeated_starts(sorted_windows: Column) -> Column:
        same = F.filter(sorted_windows, lambda w, i: F.coalesce(
            (F.get(sorted_windows, i + 1)["h"] == w["h"]), F.lit(False))
            | F.coalesce((F.when(i > 0, F.get(sorted_windows, i - 1)["h"]) == w["h"]), F.lit(False)))
        return F.sort_array(F.transform(same, lambda w: w["i"]))

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                      _let(_let(ordered, repeated_starts), covered)).otherwise(F.lit(0))

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 3, F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), h))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def judge_quality(docs: DataFrame, ratios: list[float], text_col: str = "text",
                  min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with the rule counts, ``quality_score``, ``base_failed`` and ``kept``.
    ``ratios``: the log ratio of each bucket."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    ratio = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    total = F.aggregate("_ngrams", F.lit(0.0), lambda total, g: total + F.get(ratio, bucket_of(g)))
    out = (docs.withColumn("_words", words_of(F.col(text_col))).withColumn("_lines", lines)
               .withColumn("_ngrams", ngrams_of(F.col("_words")))
               .withColumns({
                   "n_words": F.size("_words").cast("long"),
                   "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                   "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                   "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                   "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
                   "quality_score": total / F.greatest(F.size("_ngrams"), F.lit(1)),
               }).drop("_words", "_lines", "_ngrams"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (out.withColumn("base_failed", failed)
               .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score)))


def mark_trusted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, trusted) of each document; people marked the trusted ones as good."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    good = labels.where(F.col("quality") == 1).select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL")
    number, place = F.bitmap_bucket_number("doc_id"), F.bitmap_bit_position("doc_id")
    if good.select(number).distinct().count() > MAX_BITMAPS:
        found = docs.join(good.distinct().withColumn("trusted", F.lit(True)), "doc_id", "left")
        return found.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    bitmaps = good.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(place).alias("ids"))
    byte = F.conv(F.hex(F.substr("ids", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1
    return (docs.withColumn("number", number).join(F.broadcast(bitmaps), "number", "left")
                .select("text", F.coalesce(held, F.lit(False)).alias("trusted")))


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All texts that people marked as good."""
    return mark_trusted(docs, labels).where("trusted").select("text")


def filter_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document against the trusted ones among them."""
    marked = mark_trusted(docs, labels).select("text", F.lit(1).alias("raw"), F.col("trusted").cast("int").alias("good"))
    return judge_quality(docs, counted_ratios(marked))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return filter_quality(docs, read_table(spark, base_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality_score")
