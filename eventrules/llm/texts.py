"""Helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\v\f\r"


def lower_words(text: str) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``$TOKENIZER_DIR`` of the calling process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def per_text(schema: str, prepare: Callable[[], Callable[[str], tuple]]) -> Callable[..., Column]:
    """A column function that turns a text into a struct of ``schema``.

    ``prepare`` runs once per task and returns the function for single texts. NULL counts as the empty text.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = prepare()
        for texts in batches:
            rows = [one(t.as_py() or "") for t in texts]
            columns = zip(*rows) if rows else [[] for _ in arrow]
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, arrow)], fields=list(arrow)
            )

    return F.arrow_udf(apply, StructType.fromDDL(schema))


def list_array(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """Arrow list column from numpy arrays, without Python numbers in between."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


class BoundedCache(dict):
    """Results of ``compute`` by key. It starts anew at ``limit`` entries and never keeps long keys."""

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


#: Odd multipliers, one for each place in a window of words.
PLACES = np.random.default_rng(5).integers(1, 2**62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str, known: BoundedCache) -> np.ndarray:
    """64-bit hashes of the text's words in lower case; ``known`` has them by word."""
    words = lower_words(text)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each window of ``width`` hashed words."""
    n = max(0, len(words) - width + 1)
    mixed = words ^ (words >> np.uint64(31))
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total += mixed[i : i + n] * PLACES[i]
    total ^= total >> np.uint64(32)
    return total * PLACES[-1]
