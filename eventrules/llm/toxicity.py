"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms: words without their punctuation, and word beginnings, which inflected insults share.
Beside a weight for each term the machine has a short vector for each, and the products of these vectors weigh pairs:
an insult next to a group's name can count more than both alone.

Training takes a bounded sample of the labelled texts. Scoring is one pass over the data with the model, whose size is
fixed by ``terms`` and ``rank``.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved
from eventrules.llm.texts import BoundedCache, lower_words, per_text

PUNCTUATION = (string.punctuation + "¿¡«»„“”…").replace("'", "")


def terms_of(word: bytes) -> tuple[int, ...]:
    """Hashes of a word and of its first four and five letters."""
    bare = word.decode("utf-8", "replace").strip(PUNCTUATION)
    parts = [bare] * bool(bare) + [f"{bare[:n]}-" for n in (4, 5) if len(bare) >= n]
    return tuple(xxhash.xxh32_intdigest(p) for p in parts)


def term_set(text: str, known: BoundedCache) -> set[int]:
    found: set[int] = set()
    for word in set(lower_words(text)):
        found.update(known[word])
    return found


@dataclass
class FactorizationMachine:
    """Weights over presence of terms. ``hashes`` is sorted; row i of ``factors`` belongs to term i."""

    hashes: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - x**2 @ self.factors**2
        return self.bias + x @ self.weights + 0.5 * pairs.sum(axis=1)

    def score(self, present: np.ndarray) -> float:
        v = self.factors[present]
        pairs = (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum()
        return float(sigmoid(self.bias + self.weights[present].sum() + 0.5 * pairs))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_terms(examples: DataFrame, most: int) -> np.ndarray:
    """The ``most`` terms whose share differs most between the classes, by the likelihood ratio, sorted by hash."""
    texts = examples.agg(F.count("*"), F.sum("label")).first()
    share = (texts[1] or 0) / max(1, texts[0])
    counts = examples.select("label", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.count("*").alias("total"), F.sum("label").alias("toxic"))

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.ln(seen / expected)).otherwise(0.0)

    total, toxic = F.col("total"), F.col("toxic")
    ratio = part(toxic, total * share) + part(total - toxic, total * (1 - share))
    best = counts.withColumn("ratio", ratio).where("ratio > 10 AND total > 2").orderBy(F.desc("ratio"), "term")
    return np.sort(best.limit(most).select("term").toArrow()["term"].to_numpy())


def train(
    hashes: np.ndarray, samples: list[np.ndarray], labels: np.ndarray, rank: int, epochs: int, seed: int
) -> FactorizationMachine:
    """Fits samples, each the hashes of its terms, with their labels by mini-batches with adaptive steps."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        hashes, float(np.log(share / (1 - share))), np.zeros(len(hashes)), rng.normal(0, 0.01, (len(hashes), rank))
    )
    rows = [np.searchsorted(hashes, x) for x in samples]
    sums = [np.full_like(p, 1e-6) for p in (np.zeros(1), model.weights, model.factors)]
    for _ in range(epochs if len(hashes) else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 256):
            chosen = order[at : at + 256]
            x = np.zeros((len(chosen), len(hashes)))
            for i, row in enumerate(chosen):
                x[i, rows[row]] = 1
            error = (sigmoid(model.logit(x)) - labels[chosen]) / len(chosen)
            pull = x * error[:, None]
            steps = (
                np.array([error.sum()]),
                pull.sum(axis=0) + 1e-5 * model.weights,
                pull.T @ (x @ model.factors) - pull.sum(axis=0)[:, None] * model.factors + 1e-4 * model.factors,
            )
            for total, step in zip(sums, steps):
                total += step**2
            model.bias -= 0.1 * float(steps[0][0] / np.sqrt(sums[0][0]))
            model.weights -= 0.1 * steps[1] / np.sqrt(sums[1])
            model.factors -= 0.02 * steps[2] / np.sqrt(sums[2])
    return model


def fit(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    sample: int = 12_000, terms: int = 2048, rank: int = 8, epochs: int = 12, seed: int = 7,
) -> FactorizationMachine:
    """Trains on at most ``sample`` labelled texts, picked by a hash of their id.

    Rows without an id, or with a label other than 0 and 1, are no examples. An id that is labelled or found more than
    once gives one example for each pair.
    """
    rows = labels.where(F.col(label).isin(0, 1)).select(doc_id, F.col(label).alias("_label"))
    rows = rows.dropna(subset=[doc_id]).orderBy(F.xxhash64(doc_id), doc_id, "_label").limit(sample)

    def prepare():
        known = BoundedCache(terms_of)
        return lambda t: (sorted(term_set(t, known)),)

    hashed = per_text("terms array<long>", prepare)
    examples = docs.select(doc_id, text).join(F.broadcast(rows), doc_id)
    examples = examples.select(hashed(F.col(text)).alias("x"), F.col("_label").cast("long").alias("label"))
    examples = saved(examples.select("x.terms", "label").limit(2 * sample), "toxicity-examples")
    hashes = telling_terms(examples, terms)
    # Only these terms come to the driver, so long texts take no more room there than others
    told = examples.select(F.array_intersect("terms", F.lit(hashes.tolist()).cast("array<long>")).alias("terms"), "label")
    told = told.toArrow()
    samples = [np.array(x.as_py(), np.int64) for x in told["terms"]]
    return train(hashes, samples, told["label"].to_numpy().astype(np.float64), rank, epochs, seed)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    NULL and empty texts have no terms and get the model's score for that. Repeated rows score alike; existing columns
    with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        own = shared.value
        index = {h: i for i, h in enumerate(own.hashes.tolist())}
        known = BoundedCache(lambda word: tuple(index[h] for h in terms_of(word) if h in index))
        return lambda t: (own.score(np.array(sorted(term_set(t, known)), np.int64)),)

    scored = per_text("score double", prepare)
    out = docs.withColumn("score", scored(F.col(text))).withColumn("score", F.col("score.score"))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
