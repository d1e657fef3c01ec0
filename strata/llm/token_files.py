"""Token ids in ORC files, in document order, for training readers.

Documents are dealt out by ranges of their ids and sorted, so each file holds one range and the
files' order, by the numbers in their names, is the documents' order. Nothing sorts again
between the encoder and the file, which would lose the order whenever a task spills. Within a file ORC stores ids as run-length encoded
integers in stripes, with a row index every ``ROW_STRIDE`` documents and a Bloom filter
on the document id. Readers take stripes in parallel, and a lookup by document id skips
every file, stripe and row group whose statistics or filter rule the id out.

Columns: ``doc_id``, ``file_start`` (ids before the document in its file), ``n_tokens``,
``tokens`` (with the end id); reading adds ``part``, the file's place.

Defined cases: NULL and empty texts hold the end id only. Documents with one id lie next
to each other, in the order of their texts; a NULL id comes first. An empty table gives
files without rows.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from strata.llm.chunks import ChunkEncoder, with_tokens
from strata.sources.feeds import read_table
from strata.sources.lake import new_work_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SPACE = "\u0120"  # how the vocabulary of a byte-level tokenizer writes a space
ROW_STRIDE = 1000
SCHEMA = "doc_id long, file_start long, n_tokens long, tokens array<int>"
TOGETHER = 64  # words that the library gets as one text


@lru_cache(maxsize=2)
def _encoder(definition: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    starts_with_space = np.zeros(max(tokenizer.get_vocab().values()) + 1, dtype=bool)
    starts_with_space[[i for token, i in tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_new(chunks: list[str]) -> list[bytes]:
        """A chunk whose one space comes first has one id that starts with a space, the first. Such chunks go to the
        library many at a time, which is faster, and their ids are told apart by these."""
        words = [c for c in chunks if c.rfind(" ") == 0]
        if not words:
            return [ids.tobytes() for ids in encode(chunks)]
        ids = np.concatenate(encode(["".join(words[i:i + TOGETHER]) for i in range(0, len(words), TOGETHER)]))
        starts, raw = (4 * np.flatnonzero(starts_with_space[ids])).tolist(), ids.tobytes()
        if len(starts) != len(words):
            raise ValueError("the tokenizer does not start a token at every space")
        found = map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)]))
        if len(words) == len(chunks):
            return list(found)
        others = {c: None for c in chunks if c.rfind(" ") != 0}
        others.update(zip(others, (ids.tobytes() for ids in encode(list(others)))))
        return [others[c] if c in others else next(found) for c in chunks]

    return ChunkEncoder(encode_new)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer definition of a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write ``docs(doc_id, text)`` as token files into a new folder. ``tokenizer`` is the definition of a
    byte-level BPE tokenizer."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)  # a few MB, whatever the corpus
    end = np.int32(END_ID).tobytes()

    def encode(batches):
        before = 0
        for batch in with_tokens(batches, _encoder(shared.value), "text", end):
            sizes = np.diff(batch.column("tokens").offsets.to_numpy()).astype(np.int64)
            total = before + np.cumsum(sizes)
            before = int(total[-1]) if len(total) else before
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total - sizes), pa.array(sizes), batch.column("tokens")],
                ["doc_id", "file_start", "n_tokens", "tokens"])

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(encode, "doc_id long, file_start long, n_tokens long, tokens array<int>")
         .write.option("compression", "zstd").option("orc.row.index.stride", ROW_STRIDE)
         .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    place = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    return spark.read.schema(SCHEMA).orc(path).withColumn("part", place)


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The tokens of a few documents, read from the row groups that can hold them."""
    return read_token_files(spark, path).where(F.col("doc_id").isin(doc_ids))


def with_starts(tokens: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """``tokens`` with ``start``, the number of ids before each document in all files. Works on one row a file."""
    sizes = read_token_files(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return tokens.join(starts, "part").withColumn("start", F.col("before") + F.col("file_start")).drop("before")


@F.arrow_udf(LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each row's ids as little-endian 32-bit integers."""
    ids, ends = memoryview(tokens.values.to_numpy()).cast("B"), tokens.offsets.to_pylist()
    return pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())


def token_file_index(spark: SparkSession, base_dir: str, path: str | None = None,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and list where each document lies, with a checksum."""
    path = path or new_work_path(spark, "tokens")
    write_token_files(read_table(spark, base_dir, "documents"), path, read_tokenizer(tokenizer_dir))
    rows = read_token_files(spark, path).select("part", "doc_id", "file_start", "n_tokens",
                                                ids_crc32("tokens").alias("ids_crc32"))
    return with_starts(rows, spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
