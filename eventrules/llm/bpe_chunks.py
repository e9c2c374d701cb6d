"""Byte-level BPE encoding of texts of any length, and decoding.

Texts up to a chunk's length are encoded where they are. A longer text is cut into overlapping chunks, which are spread
over the cluster and split into pre-tokens each for itself. A split that starts in the middle of a text can be wrong at
first, but once it has a boundary in common with the chunk before, all later ones agree. The text is stitched at those
places, and its pieces are encoded. If two neighbours find no common boundary in their overlap, such as within a run of
thousands of letters, the split goes on from the last sure boundary instead.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrules.llm.texts import BoundedCache, list_array, tokenizer_file

#: How the vocabulary's texts were split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)


@lru_cache(maxsize=1)
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def piece_ids(path: str) -> BoundedCache:
    """Ids of single pre-tokens, as bytes of 32-bit numbers."""
    whole = tiktoken.Encoding("pieces", pat_str=r"(?s:.)+", mergeable_ranks=load_ranks(path), special_tokens={})
    return BoundedCache(lambda piece: np.array(whole.encode_ordinary(piece), np.int32).tobytes())


def encode_pieces(pieces: list[str], ids: BoundedCache) -> np.ndarray:
    return np.frombuffer(b"".join(map(ids.__getitem__, pieces)), np.int32)


def cuts(text: str, start: int) -> list[int]:
    """Boundaries in a chunk that starts at ``start``: only those between a visible character and white space.

    No pre-token reaches over such a place, whatever follows, so both sides can be encoded alone.
    """
    ends = accumulate(map(len, SPLIT.findall(text)))
    return [start + e for e in ends if e < len(text) and text[e].isspace() and not text[e - 1].isspace()]


def stitch(chunks: list[tuple[int, str, list[int]]]) -> Iterator[str]:
    """Pieces of a text from its chunks in order: (start, text, boundaries)."""
    start, text, known = chunks[0]
    for begin, following, cut in chunks[1:]:
        meet = min((c for c in set(known).intersection(cut) if c > start), default=None)
        if meet:
            yield text[: meet - start]
            start, text, known = meet, following[meet - begin :], cut
        else:
            text += following[start + len(text) - begin :]
            known = cuts(text, start)
    yield text


def encode(
    docs: DataFrame, vocabulary: str = "byte_bpe_50k.tiktoken", folder: str | None = None, text: str = "text",
    chunk: int = 65_536, overlap: int = 2_048,
) -> DataFrame:
    """``docs`` with ``ids``, the text's token ids without special tokens.

    NULL and empty texts have an empty list. Repeated rows get equal ids; an existing column ``ids`` is replaced.
    Texts longer than ``chunk`` characters are keyed by their digest, so that copies are encoded once.
    """

    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = piece_ids(tokenizer_file(vocabulary, folder))
        for texts in batches:
            yield list_array([encode_pieces(SPLIT.findall(t.as_py() or ""), ids) for t in texts], pa.int32())

    def boundaries(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for starts, texts in parts:
            yield pa.array([cuts(t.as_py(), s.as_py()) for s, t in zip(starts, texts)], pa.list_(pa.int64()))

    def join_chunks(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        ids = piece_ids(tokenizer_file(vocabulary, folder))
        chunks = sorted(zip(*(rows[c].to_pylist() for c in ("start", "part", "cuts"))))
        found = [encode_pieces(SPLIT.findall(piece), ids) for piece in stitch(chunks)]
        return pa.table({"_key": [key[0].as_py()], "ids": list_array([np.concatenate(found)], pa.int32())})

    docs = docs.drop("ids")
    is_long = F.coalesce(F.length(text) > chunk, F.lit(False))
    short = docs.where(~is_long).withColumn("ids", F.arrow_udf(whole, "array<int>")(F.col(text)))
    long = docs.where(is_long).withColumn("_key", F.sha2(F.col(text), 256))
    parts = long.select("_key", F.col(text).alias("_text")).dropDuplicates(["_key"])
    parts = parts.select("_key", "_text", F.explode(F.sequence(F.lit(0), F.length("_text") - 1, F.lit(chunk))).alias("start"))
    parts = parts.select("_key", "start", F.substring("_text", F.col("start") + 1, F.lit(chunk + overlap)).alias("part"))
    parts = parts.repartition("_key", "start")
    parts = parts.withColumn("cuts", F.arrow_udf(boundaries, "array<bigint>")("start", "part"))
    encoded = parts.groupBy("_key").applyInArrow(join_chunks, "_key string, ids array<int>")
    return short.unionByName(long.join(encoded, "_key").drop("_key"))


def decode(ids: Column, vocabulary: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> Column:
    """The bytes that the ids stand for, as a binary column. NULL gives no bytes."""

    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = {rank: piece for piece, rank in load_ranks(tokenizer_file(vocabulary, folder)).items()}
        for lists in batches:
            yield pa.array([b"".join(map(pieces.__getitem__, x.as_py() or ())) for x in lists], pa.binary())

    return F.arrow_udf(join, "binary")(ids)
