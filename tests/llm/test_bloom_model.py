"""Counts in the Bloom filter, exact word scores, and the model on held-out texts."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventrules.llm import bloom_model, queries


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_levels_come_back(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 30_000)
    counts = np.random.default_rng(2).zipf(1.5, 30_000).clip(1, 10**9)
    table = spark.createDataFrame(list(zip(keys.tolist(), counts.tolist())), "gram long, count long")
    bits = bloom_model.build_filter(table, 22)
    true = np.floor(np.log(counts) / np.log(bloom_model.LEVEL_STEP) + 1e-9).astype(int) + 1
    found = bloom_model.levels(keys.view(np.uint64), bits)
    assert (found >= true).all() and (found == true).mean() > 0.99
    others = np.random.default_rng(3).integers(-(2**63), 2**63, 30_000).view(np.uint64)
    assert (bloom_model.levels(others, bits) > 0).mean() < 0.01
    worth = bloom_model.level_counts()[true]
    assert (abs(np.log(worth / counts)) < np.log(bloom_model.LEVEL_STEP) + 0.01).all()
    small = bloom_model.build_filter(table, 17)  # too small for all: the frequent ones stay right
    often = counts >= np.sort(counts)[-100]
    assert (bloom_model.levels(keys[often].view(np.uint64), small) >= true[often]).all()


def test_exact_figures(spark, odd_docs):
    docs = odd_docs.withColumn("base_score", F.lit("clash"))
    train = docs.where("doc_id % 3 = 0")
    counts = Counter(t for r in train.collect() for t in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    for common in (3, 1000):
        rows = bloom_model.score(docs.withColumn("copy", F.col("text")), bloom_model.fit(train, common=common, log_bits=16)).collect()
        assert len(rows) == docs.count()
        for row in rows:
            own = tokens(row.copy)
            assert (row.n_tokens, row.train_tokens) == (len(own), n)
            assert row.n_known == sum(t in counts for t in own)
            base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
            assert math.isclose(row.base_score, base, rel_tol=1e-9)
            assert row.score < 0


def test_beats_word_counts_on_held_out_texts(spark, data_dir):
    scored = queries.score_language(spark, str(data_dir / "sf0.01")).where("held_out")
    sums = scored.agg(F.sum("score").alias("own"), F.sum("base_score").alias("base")).first()
    assert sums.own > sums.base


def test_empty_tables(odd_docs):
    model = bloom_model.fit(odd_docs.limit(0), log_bits=16)
    assert bloom_model.score(odd_docs.limit(0), model).count() == 0
    assert bloom_model.score(odd_docs, model).count() == odd_docs.count()


def test_filter_grows_until_every_n_gram_is_in(spark):
    texts = [" ".join(f"w{(i * 37 + j * j) % 4000}" for j in range(300)) for i in range(200)]
    train = spark.createDataFrame([(t,) for t in texts + texts], "text string")
    counts = Counter(p for t in texts + texts for p in zip(t.split(), t.split()[1:]))
    model = bloom_model.fit(train, log_bits=12)
    spelled = bloom_model.BoundedCache(bloom_model.xxhash.xxh64_intdigest)
    pairs = list(counts)
    keys = np.concatenate([bloom_model.grams(bloom_model.word_hashes(" ".join(p), spelled))[1] for p in pairs])
    true = np.floor(np.log([counts[p] for p in pairs]) / np.log(bloom_model.LEVEL_STEP) + 1e-9).astype(int) + 1
    found = bloom_model.levels(keys, model.bits)
    assert (found >= true).all() and (found == true).mean() > 0.9


def test_pairs_seen_once_count(spark):
    train = spark.createDataFrame([("red fox",), ("blue hen",), ("red",), ("blue",)], "text string")
    docs = spark.createDataFrame([("red fox",), ("red hen",)], "text string").withColumn("copy", F.col("text"))
    model = bloom_model.fit(train, log_bits=16)
    scores = {r.copy: r.score for r in bloom_model.score(docs, model, trust=1.0).collect()}
    assert scores["red fox"] > scores["red hen"] + 0.1


def test_split_filter_scores_alike(spark, odd_docs, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001/documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(odd_docs.select("doc_id", "text")).repartition(3)
    train = docs.where("doc_id % 3 = 0")
    whole, split = (
        bloom_model.score(docs.withColumn("copy", F.col("text")), bloom_model.fit(train, log_bits=16, whole_bits=b)).toPandas()
        for b in (30, 10)
    )
    order = ["doc_id", "copy"]
    whole, split = (rows.sort_values(order, ignore_index=True) for rows in (whole, split))
    assert len(whole) == docs.count() and list(whole.columns) == list(split.columns)
    for name in whole.columns:
        assert np.allclose(whole[name], split[name]) if name not in order else whole[name].equals(split[name])
