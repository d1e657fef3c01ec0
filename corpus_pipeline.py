"""From raw documents to a deduplicated, mixed and tokenized training corpus.

Each stage takes the documents that the one before it kept, written as Parquet and read
back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, mixing, near_duplicates, quality, toxicity
from strata.sources.feeds import read_table
from strata.sources.lake import new_work_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and read like the trusted ones."""
    judged = quality.filter_quality(docs, read_table(spark, sf_dir, "labels"))
    return judged.where("kept").select(*docs.columns)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from the labels doesn't find toxic."""
    labelled = toxicity.labelled_texts(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(labelled))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the target weights of their sources take, repeated where a source is short."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as token ids; one whose ids don't decode to its text stops the job."""
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "source", "lang", "text"), byte_bpe.read_ranks(), verify=True)
    return encoded.select("doc_id", "source", "lang", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [
    ("quality", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs, path = read_table(spark, sf_dir, "documents"), new_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
