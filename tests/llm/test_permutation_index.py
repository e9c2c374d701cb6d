"""The permutation index against brute force."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventrules.llm import permutation_index, queries


def brute_force(ids, vectors, own, k=10):
    at = int(np.flatnonzero(ids == own)[0])
    distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
    return sorted((d, i) for d, i in zip(distance.tolist(), ids.tolist()) if i != own)[:k]


def test_recall_and_distances(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1/embeddings.parquet")
    ids, vectors = table["vec_id"].to_numpy(), np.stack(table["embedding"].to_pylist()).astype(float)
    found = {}
    for r in queries.nearest_embeddings(spark, str(data_dir / "sf0.1")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    assert set(found) == set(ids[ids % 100 == 0].tolist())
    hits = 0
    for own, ranked in found.items():
        true = brute_force(ids, vectors, own)
        assert list(sorted(ranked)) == list(range(1, 11)) and sorted(ranked.values()) == [ranked[i] for i in range(1, 11)]
        exact = dict((i, d) for d, i in brute_force(ids, vectors, own, len(ids)))
        assert all(abs(exact[i] - d) < 1e-12 for d, i in ranked.values())
        hits += len({i for _, i in true} & {i for _, i in ranked.values()})
    assert hits >= 0.95 * 10 * len(found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]),
        (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (100, [1.0, 0.0]), (200, None),
    ]
    vectors = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, score double")
    asked = vectors.where(F.col("vec_id") % 100 == 0)
    found = [(r.query_id, r["rank"], r.vec_id, r.score) for r in permutation_index.search(vectors, asked).orderBy("query_id", "rank").collect()]
    far = 2**0.5
    assert found == [(0, 1, 100, 0.0), (0, 2, 1, far), (0, 3, 2, far), (100, 1, 0, 0.0), (100, 2, 1, far), (100, 3, 2, far)]
    assert permutation_index.search(vectors.limit(0), asked.limit(0)).count() == 0
    assert permutation_index.search(vectors, asked.limit(0)).count() == 0
