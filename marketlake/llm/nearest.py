"""Nearest neighbours by randomly rotated one-bit codes.

A vector's code holds one bit per dimension: the sign after a random rotation.
Together with two numbers, the vector's length and how well the code points in
its direction, the code estimates inner products with an error that is bounded
with high probability.  A query therefore computes exact distances only for
vectors whose lower bound beats the upper bound of its tenth-best one.

Queries and candidates meet in blocks of bounded size, each in one task; only
a block's best are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that one task compares, about.
BLOCK_ROWS = 16384
BLOCK_QUERIES = 4096
#: Width of the error bounds; 1.9 standard deviations miss few true neighbours.
BOUND = 1.9


@lru_cache(maxsize=4)
def rotation(dimension: int) -> np.ndarray:
    """The same random rotation in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


def usable(vector: str) -> Column:
    """Whether a vector is there, finite in all components and not zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every usable vector with its packed ``code``, ``length`` and ``fit`` (the
    cosine between the vector and its code's direction)."""
    rows = vectors.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for dimension in np.unique(sizes):
                part = pa.Table.from_batches([batch]).filter(pa.array(sizes == dimension)).combine_chunks()
                x = _matrix(part["vector"], int(dimension))
                length = np.sqrt((x**2).sum(axis=1))
                turned = x / length[:, None] @ rotation(int(dimension))
                fit = np.abs(turned).sum(axis=1) / np.sqrt(dimension)
                codes = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
                columns = [part["id"], part["vector"], pa.array(codes, pa.binary()), pa.array(length), pa.array(fit)]
                yield from pa.table(columns, ["id", "vector", "code", "length", "fit"]).to_batches()

    return rows.mapInArrow(run, "id long, vector array<double>, code binary, length double, fit double")


def _block_best(candidates: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Each query's nearest candidates in one block, exact among those that the bounds leave."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if candidates.num_rows and queries.num_rows:
        dimension = len(candidates["vector"][0])
        vectors, asked = _matrix(candidates["vector"], dimension), _matrix(queries["vector"], dimension)
        ids, query_ids = candidates["id"].to_numpy(), queries["id"].to_numpy()
        length, fit = candidates["length"].to_numpy(), candidates["fit"].to_numpy()
        packed = np.frombuffer(b"".join(candidates["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(packed, axis=1, count=dimension).astype(np.float32) * 2 - 1
        slack = BOUND * np.sqrt(np.maximum(1 - fit**2, 0) / max(dimension - 1, 1)) / fit
        for start in range(0, len(asked), 256):
            part = asked[start : start + 256]
            own = np.sqrt((part**2).sum(axis=1))
            turned = (part / own[:, None] @ rotation(dimension)).astype(np.float32)
            cosine = turned @ signs.T / np.float32(np.sqrt(dimension)) / fit
            middle = own[:, None] ** 2 + length**2 - 2 * own[:, None] * length * cosine
            error = 2 * own[:, None] * length * slack
            for row, query in enumerate(part):
                others = ids != query_ids[start + row]
                upper = (middle[row] + error[row])[others]
                limit = np.partition(upper, count - 1)[count - 1] if len(upper) > count else np.inf
                kept = np.flatnonzero(others & (middle[row] - error[row] <= limit))
                exact = np.sqrt(((vectors[kept] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[kept], exact))[:count]
                out["query_id"].append(np.full(len(best), query_ids[start + row]))
                out["vec_id"].append(ids[kept][best])
                out["score"].append(exact[best])
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({k: np.concatenate([np.zeros(0, kinds[k]), *v]) for k, v in out.items()})


def search(indexed: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance)
    of the ``count`` nearest vectors of each query, both from ``index``.

    A query's own id is no candidate.  Ties go to the smaller id.  Vectors of
    another dimension have no distance and never match.  Without vectors or
    queries the result is empty.
    """
    parts = max(1, -(-indexed.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dimension = F.size("vector").alias("dimension")
    left = indexed.select("*", dimension, own(parts).alias("part"), every(groups).alias("group"))
    right = queries.select("id", "vector", dimension, own(groups).alias("group"), every(parts).alias("part"))
    keys = ("dimension", "part", "group")
    best = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(lambda a, b: _block_best(a, b, count), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
