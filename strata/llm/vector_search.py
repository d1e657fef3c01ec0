"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is scaled to length 1 and rotated by a random matrix, and each coordinate's
sign is kept: one bit a dimension, packed. Two numbers correct the estimate: the
vector's length and ``fit``, the inner product of the rotated vector with its code. For
a query q, ``length * <code, rotated q> / fit`` estimates the inner product, with an
error of at most ``ERROR * length * |q| * sqrt((1 / fit^2 - 1) / (dim - 1))`` in all but
about one case in thousands. Candidates whose upper bound reaches the k-th largest lower
bound are ranked again by exact inner products in double precision.

The stated queries meet all rows in blocks of bounded size, and each pair of blocks keeps
``k`` rows a query, so no task sees more than two blocks.

Defined cases: vectors that are NULL, zero, or hold NULL or non-finite numbers take no
part; only vectors of one dimension are compared. Ties go to the smaller id. Rows with
equal ids count one by one, but never as neighbours of themselves.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.feeds import read_table

ERROR = 4.0
BLOCK = 8192
QUERIES_AT_ONCE = 256
INDEX = "vec_id long, dim int, code binary, length double, fit double, embedding array<double>"


@lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed signs, lengths, fits) of the rows of a matrix."""
    length = np.sqrt((vectors ** 2).sum(axis=1))
    turned = (vectors / length[:, None]) @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def usable(vector: Column) -> Column:
    """Whether a vector takes part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _index(batches):
    for batch in batches:
        ids, dims = np.array(batch.column("vec_id").to_pylist()), np.array(batch.column("dim").to_pylist())
        for dim in np.unique(dims).tolist():
            rows = np.flatnonzero(dims == dim)
            vectors = np.array(batch.column("embedding").take(pa.array(rows)).to_pylist(), dtype=np.float64)
            codes, length, fit = encode(vectors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array([dim] * len(rows), pa.int32()), pa.array([c.tobytes() for c in codes]),
                 pa.array(length), pa.array(fit), pa.array(list(vectors))],
                ["vec_id", "dim", "code", "length", "fit", "embedding"])


def index_vectors(vectors: DataFrame) -> DataFrame:
    """Codes and correction numbers of all usable rows of ``vectors(vec_id, embedding)``."""
    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return (whole.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                 .select("vec_id", F.size("embedding").alias("dim"), "embedding").mapInArrow(_index, INDEX))


def _matrix(table: pa.Table, dim: int) -> np.ndarray:
    return table.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, dim)


def _best_of_block(k: int):
    def run(key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and rows.num_rows:
            dim = key[0].as_py()
            packed = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
            signs = np.unpackbits(packed, axis=1, count=dim).astype(np.float32) * 2 - 1
            length, fit = rows.column("length").to_numpy(), rows.column("fit").to_numpy()
            scale = (length / fit / np.sqrt(dim)).astype(np.float32)
            slack = (ERROR * length * np.sqrt(np.maximum(1 / fit ** 2 - 1, 0) / max(dim - 1, 1))).astype(np.float32)
            ids, vectors = rows.column("vec_id").to_numpy(), _matrix(rows, dim)
            query_ids, wanted = queries.column("vec_id").to_numpy(), _matrix(queries, dim)
            for start in range(0, len(wanted), QUERIES_AT_ONCE):
                some = wanted[start:start + QUERIES_AT_ONCE]
                estimate = (some @ rotation(dim).T).astype(np.float32) @ signs.T * scale
                error = np.sqrt((some ** 2).sum(axis=1)).astype(np.float32)[:, None] * slack + 1e-6
                for i, query in enumerate(query_ids[start:start + QUERIES_AT_ONCE].tolist()):
                    others = ids != query
                    low = (estimate[i] - error[i])[others]
                    least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                    near = np.flatnonzero(others & (estimate[i] + error[i] >= least))
                    exact = (vectors[near] * some[i]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    out += [(query, v, s) for v, s in zip(ids[near][best].tolist(), exact[best].tolist())]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})
    return run


def nearest(index: DataFrame, queries: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``index`` with the largest inner product with each row
    of ``queries``, which is a part of an index too."""
    n_rows = max(1, -(-index.count() // block))
    n_queries = max(1, -(-queries.count() // block))

    def dealt(rows: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_n)))
                    .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_n - 1).cast("long")))))

    left = dealt(queries, "query_block", n_queries, "row_block", n_rows).select(
        "dim", "query_block", "row_block", "vec_id", "embedding")
    right = dealt(index, "row_block", n_rows, "query_block", n_queries)
    keys = ["dim", "query_block", "row_block"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
                 .applyInArrow(_best_of_block(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    index = index_vectors(read_table(spark, base_dir, "embeddings"))
    return nearest(index, index.where(F.col("vec_id") % 20 == 0))
