"""URL filter: explicit rules, and boosted trees for the urls that no rule decides.

A rule is a host with the start of a path; it fits the host and all its subdomains, and
the longest fitting rule wins. Urls that rules decide are the labelled examples from which
gradient-boosted trees learn, on lexical features only: lengths, depth, shares of digits
and other signs, character entropy, parameter counts, how often the host's suffix occurs among
all urls, and how often rules block it. The trees learn from at most ``MAX_EXAMPLES`` urls.

Defined cases: a NULL url, or one without ``://``, has an empty host and path and is judged
by the trees like any other. Without blocked or without allowed examples there is nothing
to tell apart, and every other url is allowed. Repeated rows are judged alike. Input columns
named like a result (``RESULTS``) are replaced by it; all others are kept, whatever their names.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.feeds import read_table
from strata.sources.lake import shared_dir

#: (verdict, host and path start)
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
MAX_EXAMPLES = 20_000
RESULTS = ("host", "path", "rule", "verdict")
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def split_url(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z in lower case) and ``path``."""
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": host, "path": F.regexp_extract(url, _PARTS, 2)})


def fitting_rule(rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``, else NULL."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = F.col("path").startswith(slash + path) & F.concat(F.lit("."), "host").endswith("." + host)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _count(text: Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))


def _entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    def part(c: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)
        return -share * F.log2(share)

    signs = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(F.transform(signs, part), F.lit(0.0), lambda a, b: a + b)


def lexical_features(urls: DataFrame) -> tuple[DataFrame, list[str]]:
    """``urls`` with numeric columns made from the url's characters, and their names."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    features = {
        "f_length": F.length(url), "f_host_length": F.length("host"), "f_path_length": F.length("path"),
        "f_depth": _count(F.col("path"), "/"), "f_labels": _count(F.col("host"), "."),
        "f_hyphens": _count(F.col("host"), "-"), "f_parameters": _count(url, "="), "f_joints": _count(url, "&"),
        "f_digits": F.length(F.regexp_replace(url, "[^0-9]+", "")) / size,
        "f_signs": F.length(F.regexp_replace(url, "[0-9A-Za-z]+", "")) / size,
        "f_entropy": _entropy(url), "f_secure": url.startswith("https://").cast("int"),
    }
    return urls.withColumns({k: v.cast("double") for k, v in features.items()}), list(features)


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def suffix_counts(parts: DataFrame) -> DataFrame:
    """(_suffix, f_seen, f_blocked) of every host suffix: how many urls have it, and the share that rules block of
    those that they decide. ``parts`` has ``host`` and ``_found``."""
    decided = F.count("_found.verdict")
    return (parts.groupBy(suffix_of(F.col("host")).alias("_suffix"))
                 .agg(F.count(F.lit(1)).cast("double").alias("f_seen"),
                      ((F.count_if(F.col("_found.verdict") == "block") + 1) / (decided + 2)).alias("f_blocked")))


def prepared(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``rows``, with ``url``, ``host`` and ``path``, and ``_features``, the vector that the trees read."""
    rows, names = lexical_features(rows.withColumn("_suffix", suffix_of(F.col("host"))))
    rows = rows.join(suffixes, "_suffix", "left").fillna({"f_seen": 0.0, "f_blocked": 0.5})
    return VectorAssembler(inputCols=[*names, "f_seen", "f_blocked"], outputCol="_features").transform(rows)


def fit_trees(known: DataFrame, suffixes: DataFrame) -> GBTClassificationModel:
    """Trees that predict ``_blocked`` from labelled urls: ``known`` has url, host, path and label, 1 for unwanted ones."""
    return GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_blocked", maxIter=10, maxDepth=4,
                         seed=7).fit(prepared(known, suffixes).select("_features", "label"))


def judge_urls(urls: DataFrame, url_col: str = "url", rules=RULES, limit: int = MAX_EXAMPLES) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``."""
    shared_dir(urls.sparkSession)
    rows = urls.select(F.col(url_col).alias("url"), F.struct("*").alias("_row"))  # safe from the names used below
    parts = split_url(rows).withColumn("_found", fitting_rule(rules))
    known = (parts.where("_found IS NOT NULL").select("url", "host", "path",
                                                      (F.col("_found.verdict") == "block").cast("int").alias("label"))
                  .distinct().orderBy(F.xxhash64("url"), "url").limit(limit).persist())
    verdict = F.coalesce("_found.verdict", F.lit("allow"))
    if known.select("label").distinct().count() == 2:
        # Stays cached, as the verdicts read it; its known size lets the planner broadcast it where it is small.
        suffixes = suffix_counts(parts).persist()
        suffixes.count()
        parts = fit_trees(known, suffixes).transform(prepared(parts, suffixes))
        verdict = F.coalesce("_found.verdict", F.when(F.col("_blocked") == 1, "block").otherwise("allow"))
    known.unpersist()
    return parts.select(*[F.col("_row")[c].alias(c) for c in urls.columns if c not in RESULTS], "host", "path",
                        F.col("_found.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
