"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments, first a few long ones and then more short ones. The means and
deviations of two vectors' segments bound their distance from below, and with their lengths
that bounds the inner product from above. Candidates that can't reach a query's current
k-th score are given up at the coarse level, then at the finer one; the rest are computed
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (4, 16)
BLOCK = 8192  # vectors that go to a task together, from each side
CHUNK = 2048  # candidates bounded at a time


def whole_vectors(vectors: DataFrame, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """``id, v``: every component as floor(scale * x); without vectors that are null or hold a
    component that is null or not finite."""
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(finite)
            .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v")))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment its mean and its deviation, both times the root of its length. The squared
    distance of two rows of statistics is at most that of the vectors, and so their inner
    product at least the vectors' inner product."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    size = np.diff(cuts)
    mean = np.add.reduceat(vectors, cuts[:-1], axis=1) / size
    square = np.add.reduceat(vectors ** 2, cuts[:-1], axis=1) / size
    return np.c_[mean, np.sqrt(np.maximum(square - mean ** 2, 0))] * np.sqrt(np.r_[size, size])


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows; in floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class BestMatches:
    """The k best candidates so far of each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = [segment_statistics(vectors.astype(float), s) for s in SEGMENTS]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def look_at(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Improves the matches with the candidates that the bounds leave."""
        real = vectors.astype(float)
        alive = np.ones((len(self.ids), len(ids)), bool)
        for query, segments in zip(self.statistics, SEGMENTS):
            rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
            if not len(rows) or not len(columns):
                return
            bound = query[rows] @ segment_statistics(real[columns], segments).T
            room = 1e-6 + 1e-9 * np.abs(bound)  # for rounding, so that no bound is too low
            alive[np.ix_(rows, columns)] &= bound + room >= self.least[rows, None]
        columns = np.flatnonzero(alive.any(0))
        score = _product(self.vectors, vectors[columns])
        alive = alive[:, columns] & (score >= self.least[:, None]) & (ids[columns] != self.ids[:, None])
        for row in np.flatnonzero(alive.any(1)).tolist():
            hit = alive[row]
            best = np.r_[self.found[row][0], score[row, hit]], np.r_[self.found[row][1], ids[columns][hit]]
            order = np.lexsort((best[1], -best[0]))[:self.k]
            self.found[row] = best[0][order], best[1][order]
            if len(order) == self.k:
                self.least[row] = self.found[row][0][-1]


def _blocks(vectors: DataFrame, name: str) -> DataFrame:
    """The vectors in rows of about ``BLOCK``, dealt by id."""
    blocks = max(1, -(-vectors.count() // BLOCK))
    return (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(name))
            .agg(F.collect_list(F.struct("id", "v")).alias(f"{name}_vectors")))


def _by_length(column: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a block by vector length, each id once."""
    rows = pa.concat_arrays(column.chunks).flatten()
    ids, first = np.unique(rows.field("id").to_numpy(), return_index=True)
    vectors = rows.field("v").take(pa.array(first))
    length = vectors.value_lengths().to_numpy()
    out = {}
    for size in np.unique(length[length > 0]).tolist():
        at = np.flatnonzero(length == size)
        out[size] = ids[at], vectors.take(pa.array(at)).flatten().to_numpy().reshape(-1, size)
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other vectors with the highest inner product for
    every vector whose ``id`` meets ``is_query``; all of them if there are fewer.

    Components count as floor(scale * x), so that scores are exact integers; they must fit 64
    bits. Ties go to the smaller id. Vectors that are null, empty or without id, or that hold
    a component that is null or not finite, take no part. Only vectors of the same length are
    compared, rows that repeat an id count once, and an empty table gives no rows.
    The queries meet the candidates in blocks; a task holds one block of each.
    """
    usable = whole_vectors(vectors, scale, id_col, vector_col)
    pairs = _blocks(usable.where(is_query), "asked").crossJoin(_blocks(usable, "given"))

    def match(block: pa.Table) -> pa.Table:
        queries, candidates = _by_length(block["asked_vectors"]), _by_length(block["given_vectors"])
        found = []
        for size, (ids, asked) in queries.items():
            if size in candidates:
                best = BestMatches(ids, asked, k)
                for at in range(0, len(candidates[size][0]), CHUNK):
                    best.look_at(*(x[at:at + CHUNK] for x in candidates[size]))
                found += [(np.full(len(m[0]), i), m[1], m[0]) for i, m in zip(ids, best.found)]
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.groupBy("asked", "given").applyInArrow(match, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
