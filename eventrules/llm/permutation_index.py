"""Nearest neighbours through a permutation index.

Near vectors see a set of pivots in nearly the same order. Each vector is represented by its nearest pivots in order
and posted, with its place in that order, in the inverted file of each of them. A query reads the files of its own
pivots only and ranks vectors by Spearman's footrule, the sum of differences in place. The best share of them is ranked
again by exact distance.

The index is built block by block within the tasks that read the vectors; each task answers all queries over its
blocks, and only its best neighbours of each query are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Neither NULL nor zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Each vector's ``prefix`` nearest pivots in order."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :prefix]


class Block:
    """Inverted files over some vectors: for each pivot the vectors that have it, and at which place."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self.ids, self.vectors, self.prefix = ids, vectors, prefix
        order = nearest_pivots(vectors, pivots, prefix)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))[:-1]
        self.rows = np.split(by_pivot // order.shape[1], ends)
        self.places = np.split(by_pivot % order.shape[1], ends)

    def nearest(self, own: int, query: np.ndarray, order: np.ndarray, k: int, share: float, least: int):
        """The ``k`` nearest of the best ``share`` by footrule, without vectors of the query's own id."""
        # a vector that lacks a pivot counts as having it just after its last one
        rule = np.full(len(self.ids), (self.prefix - np.arange(len(order))).sum())
        for place, pivot in enumerate(order):
            rule[self.rows[pivot]] += np.abs(self.places[pivot] - place) - (self.prefix - place)
        rule[self.ids == own] = np.iinfo(rule.dtype).max
        n = min(len(rule), max(least, math.ceil(share * len(rule))))
        best = np.argpartition(rule, n - 1)[:n]
        best = best[self.ids[best] != own]
        distance = np.sqrt(((self.vectors[best] - query) ** 2).sum(axis=1))
        found = sorted({(distance[i], int(self.ids[best[i]])) for i in nearest_with_ties(distance, k, self.ids[best])})
        return found[:k]


def nearest_with_ties(distance: np.ndarray, k: int, ids: np.ndarray) -> np.ndarray:
    """Places of the nearest vectors up to the k-th different id, ties included."""
    order = np.argsort(distance, kind="stable")
    seen: set[int] = set()
    for at, i in enumerate(order):
        if len(seen) >= k and distance[i] > distance[order[at - 1]]:
            return order[:at]
        seen.add(int(ids[i]))
    return order


def search(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector: str = "embedding", k: int = 10,
    pivots: int = 256, prefix: int = 96, rerank: float = 0.2, least: int = 1_000, query_block: int = 20_000,
) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id``, ``rank`` (from 1), the id and ``score``, the distance.

    Distances are Euclidean, in double precision; ties go to the smaller id. Vectors that are NULL or zero, hold NULL
    or non-finite components, or differ in length from most pivots' take no part, nor do rows without an id. A query's
    own id is no candidate. Rows that repeat count once. Other columns are left out. ``pivots`` vectors are sampled to
    fit the index; every row is indexed. ``rerank`` is the share of each block that exact distances rank again, and
    ``least`` the smallest number. Queries are sent to the tasks in blocks of about ``query_block``.
    """
    spark = vectors.sparkSession
    row = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector).alias("v")).where(usable(F.col("v")) & F.col("id").isNotNull())
    data, asked = row(vectors), row(queries)
    schema = "query_id long, vec_id long, score double"
    sample = data.orderBy(F.xxhash64("id"), "id", F.hash("v")).limit(pivots).toArrow()
    lengths = [len(v) for v in sample["v"].to_pylist()]
    if not lengths:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    width = max(set(lengths), key=lengths.count)
    data, asked = data.where(F.size("v") == width), asked.where(F.size("v") == width)
    fitted = matrix(sample.filter(pa.array([n == width for n in lengths]))["v"], width)
    own_prefix = min(prefix, len(fitted))

    def answer(block: DataFrame) -> DataFrame:
        table = block.dropDuplicates(["id"]).toArrow()
        wanted = matrix(table["v"], width)
        sent = spark.sparkContext.broadcast((table["id"].to_numpy(), wanted, nearest_pivots(wanted, fitted, own_prefix)))

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, questions, orders = sent.value
            best: list[list[tuple[float, int]]] = [[] for _ in ids]
            for batch in batches:
                if batch.num_rows:
                    index = Block(batch.column(0).to_numpy(), matrix(batch.column(1), width), fitted, own_prefix)
                    for i, own in enumerate(ids):
                        found = index.nearest(own, questions[i], orders[i], k, rerank, least)
                        best[i] = sorted({*best[i], *found})[:k]
            flat = [(int(q), v, d) for q, found in zip(ids, best) for d, v in found]
            columns = zip(*flat) if flat else ([], [], [])
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], names=["query_id", "vec_id", "score"]
            )

        return data.mapInArrow(task, schema)

    blocks = max(1, math.ceil(asked.count() / query_block))
    found = None
    for b in range(blocks):
        part = answer(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b))
        found = part if found is None else found.unionByName(part)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("vec_id").alias(id_col), "score")
