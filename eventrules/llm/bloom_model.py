"""Language-model scores from counts in a log-frequency Bloom filter.

Words and word pairs are counted over all training texts. The filter holds every count as a level on a logarithmic scale:
an n-gram of level 5 is entered five times, as itself with the numbers 1 to 5. Asking for 1, 2, 3 and so on until the
filter says no gives the level back. The filter grows with the number of entries, so that every counted n-gram is in it.
It is broadcast up to a size; a larger one stays a table of parts by hash, and the n-grams of the texts are sent to them.

A word's probability after another is its pair's count, smoothed towards the word's own share.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved
from eventrules.llm.texts import BoundedCache, list_array, window_hashes, word_hashes

#: A count's level is 1 + the number of times it can be divided by this and stay 1 or more.
LEVEL_STEP = 1.5
#: Level of counts beyond any corpus.
TOP_LEVEL = 110
#: The filter's parts go by the first bits of an n-gram's hash: at least so many bits, and more if parts would be larger.
PART_BITS = 8
LARGEST_PART = 22
PROBES = 4
#: Stand for the place before a text and the one after it.
START, END = (np.uint64(xxhash.xxh64_intdigest(mark)) for mark in (b" start", b" end"))
#: Tokens that are handled at a time.
BLOCK = 500_000
#: Characters of the texts that ask a split filter together.
BLOCK_CHARS = 6_000_000


def spell(text: str, known: BoundedCache) -> np.ndarray:
    """Hashes of the start mark, the words and the end mark."""
    return np.concatenate([[START], word_hashes(text, known), [END]])


def grams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens and of all pairs; the last bit tells the two kinds apart."""
    return tokens & ~np.uint64(1), window_hashes(tokens, 2) | np.uint64(1)


def blocks(texts: Iterator[pa.Array], known: BoundedCache) -> Iterator[list[np.ndarray]]:
    """Spelled texts in lists of about ``BLOCK`` tokens that never mix two batches."""
    for batch in texts:
        block: list[np.ndarray] = []
        size = 0
        for text in batch:
            block.append(spell(text.as_py() or "", known))
            size += len(block[-1])
            if size >= BLOCK:
                yield block
                block, size = [], 0
        yield block


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``count`` of all tokens and pairs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BoundedCache(xxhash.xxh64_intdigest)
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["gram", "count"])

        for block in blocks((b.column(0) for b in batches), known):
            for tokens in block:
                singles, pairs = grams(tokens)
                waiting += [singles[1:], pairs]
            if sum(map(len, waiting)) >= 16 * BLOCK:
                yield counted()
                waiting.clear()
        if waiting:
            yield counted()

    counts = texts.mapInArrow(task, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
    return saved(counts, "ngram-counts")


def is_word(gram: Column) -> Column:
    return gram.bitwiseAND(1) == 0


def level(count: Column) -> Column:
    return (F.floor(F.log(count.cast("double")) / F.log(F.lit(LEVEL_STEP)) + 1e-9) + 1).cast("int")


def level_counts(most: int = TOP_LEVEL) -> np.ndarray:
    """The count that each level stands for, the middle of those that it covers; level 0 is none."""
    edges = LEVEL_STEP ** np.arange(most)
    return np.concatenate([[0], np.maximum(1, (np.ceil(edges) + np.maximum(np.ceil(edges), np.ceil(edges * LEVEL_STEP) - 1)) / 2)])


def places(keys: np.ndarray, number: int | np.ndarray, part_size: int) -> list[np.ndarray]:
    """Bits within its part that an n-gram with a level's number sets."""
    mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD1B54A32D192ED03) * np.asarray(number, np.uint64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return [((mixed + np.uint64(i) * step) & np.uint64(part_size - 1)).astype(np.int64) for i in range(PROBES)]


def part_bits(log_bits: int) -> int:
    """How many of a hash's first bits tell the part, in a filter of ``2**log_bits`` bits."""
    return max(PART_BITS, log_bits - LARGEST_PART)


def part_slices(keys: np.ndarray, log_bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The parts that sorted keys belong to, and the keys of each."""
    parts, starts = np.unique(keys >> np.uint64(64 - part_bits(log_bits)), return_index=True)
    return parts.astype(np.int32), np.split(keys, starts[1:])


def levels(keys: np.ndarray, bits: np.ndarray, whole: bool = True) -> np.ndarray:
    """Each n-gram's level, by asking the filter for one number after the other.

    ``bits`` are the ``whole`` filter or the one part that all keys belong to.
    """
    log_bits = (len(bits) * 8).bit_length() - 1
    log_parts = part_bits(log_bits) if whole else 0
    part_size = 1 << (log_bits - log_parts)
    found = np.zeros(len(keys), np.int64)
    left, number = np.arange(len(keys)), 1
    while len(left) and number <= TOP_LEVEL:
        own = keys[left]
        first = (own >> np.uint64(64 - log_parts)).astype(np.int64) * part_size if whole else 0
        there = np.ones(len(left), bool)
        for at in places(own, number, part_size):
            at += first
            there &= (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        left = left[there]
        found[left] = number
        number += 1
    return found


@dataclass
class BloomModel:
    """Counts of a corpus. ``counts`` has them exactly, by word; ``common`` those of the most frequent words.

    The filter of ``2**log_bits`` bits is whole in ``bits``, or a table of ``parts`` if it is too large to broadcast.
    """

    log_bits: int
    bits: np.ndarray | None
    parts: DataFrame | None
    tokens: int
    words: int
    common: np.ndarray
    common_counts: np.ndarray
    counts: DataFrame


def filter_size(counts: DataFrame, least: int) -> int:
    """Logarithm of the bits that all n-grams need, ``least`` or more."""
    entries = counts.agg(F.coalesce(F.sum(level(F.col("count"))), F.lit(0))).first()[0]
    return max(least, math.ceil(math.log2(max(1, entries) * PROBES / math.log(2))))


def filter_parts(counts: DataFrame, log_bits: int) -> DataFrame:
    """The filter of ``2**log_bits`` bits as a table with ``part`` and ``bits``; parts without n-grams have no row."""
    part_size = 1 << (log_bits - part_bits(log_bits))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """N-grams with their levels, packed by part."""
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            keys, tops = map(np.concatenate, zip(*waiting))
            order = np.argsort(keys)
            parts, own = part_slices(keys[order], log_bits)
            tops = np.split(tops[order], np.cumsum([len(k) for k in own])[:-1])
            return pa.RecordBatch.from_arrays(
                [pa.array(parts), *(pa.array([x.tobytes() for x in xs], pa.binary()) for xs in (own, tops))],
                names=["part", "keys", "tops"],
            )

        for batch in batches:
            waiting.append((batch["gram"].to_numpy().view(np.uint64), batch["level"].to_numpy().astype(np.uint8)))
            if sum(len(keys) for keys, _ in waiting) >= 4 * BLOCK:
                yield packed()
                waiting.clear()
        if waiting:
            yield packed()

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, tops = (
            np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in rows[name]])
            for name, kind in (("keys", np.uint64), ("tops", np.uint8))
        )
        own = np.zeros(part_size, bool)
        for number in range(1, int(tops.max()) + 1):
            for at in places(keys[tops >= number], number, part_size):
                own[at] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(own, bitorder="little").tobytes()]})

    entered = counts.select("gram", level(F.col("count")).alias("level"))
    dealt = entered.mapInArrow(deal, "part int, keys binary, tops binary")
    return dealt.groupBy("part").applyInArrow(build, "part int, bits binary")


def build_filter(counts: DataFrame, log_bits: int) -> np.ndarray:
    """The whole filter of ``2**log_bits`` bits, as bytes."""
    bits = np.zeros((1 << part_bits(log_bits), 1 << (log_bits - part_bits(log_bits) - 3)), np.uint8)
    for row in filter_parts(counts, log_bits).collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def fit(texts: DataFrame, text: str = "text", log_bits: int = 28, common: int = 200_000, whole_bits: int = 30) -> BloomModel:
    """Counts all of ``texts``; NULL counts as the empty text, which has the end mark only.

    The filter has ``2**log_bits`` bits, or as many more as the n-grams need; above ``2**whole_bits`` it stays in parts.
    ``common`` sets how many of the most frequent words are kept with exact counts.
    """
    counts = count_grams(texts.select(text))
    words = counts.where(is_word(F.col("gram")))
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    often = words.orderBy(F.desc("count"), "gram").limit(common).toArrow().sort_by("gram")
    log_bits = filter_size(counts, log_bits)
    whole = log_bits <= whole_bits
    return BloomModel(
        log_bits,
        build_filter(counts, log_bits) if whole else None,
        None if whole else saved(filter_parts(counts, log_bits), "ngram-filter"),
        total.tokens, total.words, often["gram"].to_numpy(), often["count"].to_numpy(), words,
    )


def numbered_blocks(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` saved with ``_row`` and with ``_block``, which holds texts of about ``BLOCK_CHARS`` together."""

    def number(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        done = 0
        for batch in lengths:
            ends = done + np.cumsum(batch.to_numpy(zero_copy_only=False))
            yield pa.array(ends // BLOCK_CHARS, pa.int64())
            done = ends[-1] if len(ends) else done

    row = F.monotonically_increasing_id()
    length = F.coalesce(F.length(text), F.lit(0)).cast("long") + 1
    docs = docs.withColumns({"_row": row, "_block": F.arrow_udf(number, "long")(length)})
    first = F.shiftleft(F.shiftright("_row", 33), 33)  # a partition's rows count from here
    return saved(docs.withColumn("_block", first + F.col("_block")), "model-texts")


def asked_levels(docs: DataFrame, model: BloomModel, text: str) -> DataFrame:
    """The distinct n-grams of each ``_block`` as ``keys`` with their ``levels``, in a row for each part of the filter."""
    log_bits = model.log_bits

    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        known = BoundedCache(xxhash.xxh64_intdigest)
        found = [np.unique(np.concatenate(grams(np.concatenate(b)))) for b in blocks(iter(rows[text].chunks), known) if b]
        parts, own = part_slices(np.unique(np.concatenate(found)), log_bits)
        return pa.table({
            "_block": pa.array([key[0].as_py()] * len(parts), pa.int64()), "part": pa.array(parts),
            "keys": pa.array([k.tobytes() for k in own], pa.binary()),
        })

    def answer(parts: pa.Table, asked: pa.Table) -> pa.Table:
        bits = np.frombuffer(parts["bits"][0].as_buffer(), np.uint8) if len(parts) else None
        keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in asked["keys"]]
        found = [np.zeros(len(k), np.uint8) if bits is None else levels(k, bits, False).astype(np.uint8) for k in keys]
        return pa.table({
            "_block": asked["_block"], "keys": asked["keys"], "levels": pa.array([f.tobytes() for f in found], pa.binary()),
        })

    asked = docs.select("_block", text).groupBy("_block").applyInArrow(ask, "_block long, part int, keys binary")
    return model.parts.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(
        answer, "_block long, keys binary, levels binary"
    )


def score(docs: DataFrame, model: BloomModel, text: str = "text", trust: float = 1000.0) -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``base_score`` is the text's log10 probability by exact word counts with half a count added; ``n_known`` counts
    tokens that training has seen. ``score`` is the model's own log10 probability. ``trust`` is how many occurrences of
    a word weigh as much as the smoothing. NULL and empty texts consist of the end mark. Repeated rows score alike;
    existing columns with these names are replaced.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*(n for n in names if n != text))
    shared = docs.sparkSession.sparkContext.broadcast((model.bits, model.common, model.common_counts))
    total = model.tokens + 0.5 * (model.words + 1)
    worth = level_counts()
    fields = ["n_tokens", "n_known", "logs", "score", "rare"]
    figures = pa.struct(list(zip(fields, [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())])))

    def judge(texts: Iterator[pa.Array], level_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.Array]:
        known = BoundedCache(xxhash.xxh64_intdigest)
        _, common, common_counts = shared.value

        def rows(block: list[np.ndarray]) -> pa.Array:
            sizes = np.array([len(t) for t in block])
            ends = np.cumsum(sizes)
            tokens = np.concatenate(block)
            singles, pairs = grams(tokens)
            distinct, at = np.unique(singles, return_inverse=True)
            seen = worth[level_of(distinct)][at]
            distinct, at = np.unique(pairs, return_inverse=True)
            together = np.minimum(worth[level_of(distinct)][at], seen[:-1])
            share = (seen[1:] + 0.5) / total
            logs = np.append(0, np.log10((together + trust * share) / (seen[:-1] + trust)))
            logs[ends[:-1]] = 0  # pairs that reach from one text to the next
            scores = np.add.reduceat(logs, ends - sizes)

            own = singles.view(np.int64)
            place = np.minimum(np.searchsorted(common, own), max(0, len(common) - 1))
            is_common = common[place] == own if len(common) else np.zeros(len(own), bool)
            exact = np.zeros(len(own))
            exact[is_common] = np.log10(common_counts[place[is_common]] + 0.5)
            is_common[ends - sizes] = True  # the start mark is no token
            exact[ends - sizes] = 0
            n_common = np.add.reduceat(is_common.astype(np.int64), ends - sizes) - 1
            rare = [t[~c] for t, c in zip(np.split(own, ends[:-1]), np.split(is_common, ends[:-1]))]
            return pa.StructArray.from_arrays(
                [
                    pa.array(sizes - 1), pa.array(n_common), pa.array(np.add.reduceat(exact, ends - sizes)),
                    pa.array(scores), list_array(rare, pa.int64()),
                ],
                names=fields,
            )

        for batch in texts:
            found = [rows(block) for block in blocks(iter([batch]), known) if block]
            yield pa.concat_arrays(found) if found else pa.array([], figures)

    def whole(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bits = shared.value[0]
        return judge(texts, lambda keys: levels(keys, bits))

    def in_parts(rows: pa.Table, answers: pa.Table) -> pa.Table:
        keys, found = (
            np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in answers[name]])
            for name, kind in (("keys", np.uint64), ("levels", np.uint8))
        )
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        judged = judge(iter(rows[text].chunks), lambda own: found[np.searchsorted(keys, own)])
        return pa.table({"_row": rows["_row"], "_m": pa.chunked_array(judged, figures)})

    result = "n_tokens long, n_known long, logs double, score double, rare array<long>"
    if model.parts is None:
        out = docs.withColumn("_m", F.arrow_udf(whole, result)(F.col(text))).drop(text)
        out = out.withColumn("_row", F.monotonically_increasing_id())
    else:
        placed = numbered_blocks(docs, text)
        answers = asked_levels(placed, model, text)
        judged = placed.select("_block", "_row", text).groupBy("_block").cogroup(answers.groupBy("_block"))
        judged = judged.applyInArrow(in_parts, f"_row long, _m struct<{result.replace(' ', ':').replace(',:', ',')}>")
        out = placed.drop(text, "_block").join(judged, "_row")
    out = saved(out, "model-scores")
    rare = out.select("_row", F.explode("_m.rare").alias("gram")).join(model.counts, "gram", "left")
    rare = rare.groupBy("_row").agg(
        F.count("count").alias("_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("_logs")
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    out = out.join(rare, "_row", "left").withColumns({
        "n_tokens": F.col("_m.n_tokens"),
        "n_known": F.col("_m.n_known") + zero("_known"),
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": F.col("_m.logs") + zero("_logs") - F.col("_m.n_tokens") * float(np.log10(total)),
        "score": F.col("_m.score"),
    })
    return out.drop("_m", "_row", "_known", "_logs")
