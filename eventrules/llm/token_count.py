"""Token counts by byte-pair merging, without producing the tokens.

A stretch of text starts as one symbol per character. A heap holds every neighbouring pair that the vocabulary knows
as one piece; the best pair is merged again and again, and a linked list keeps track of neighbours. The count is the
number of first symbols less the merges. A character outside the vocabulary counts as its UTF-8 bytes.

No piece of the vocabulary has a space after another character, so merges never cross from a word to the next space:
each run of spaces with the word behind it is counted alone, and frequent ones are remembered.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventrules.llm.texts import BoundedCache, per_text, tokenizer_file

SPACE = "▁"
STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*")


def count_merged(symbols: str, ranks: dict[str, float]) -> int:
    """Symbols left after merging the lowest-ranked pair, the leftmost first, until none is known."""
    n = len(symbols)
    end = list(range(1, n + 1))  # a symbol reaches from its start to its end; the next one starts there
    before = list(range(-1, n))
    heap = []
    for i in range(n - 1):
        rank = ranks.get(symbols[i : i + 2])
        if rank is not None:
            heap.append((rank, i, i + 1, i + 2))
    heapify(heap)
    merges = 0
    while heap:
        _, start, middle, stop = heappop(heap)
        if end[start] != middle or end[middle] != stop:
            continue  # one of the two has been merged meanwhile
        merges += 1
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            rank = ranks.get(symbols[start : end[stop]])
            if rank is not None:
                heappush(heap, (rank, start, stop, end[stop]))
        if start:
            left = before[start]
            rank = ranks.get(symbols[left:stop])
            if rank is not None:
                heappush(heap, (rank, left, start, stop))
    count, i = n - merges, 0
    if any(c not in ranks for c in symbols):
        while i < n:
            if end[i] == i + 1 and symbols[i] not in ranks:
                count += len(symbols[i].encode("utf-8", "replace")) - 1
            i = end[i]
    return count


@lru_cache(maxsize=1)
def stretch_counts(path: str) -> BoundedCache:
    model = SentencePieceProcessor(model_file=path)
    ranks = {
        model.id_to_piece(i): -model.get_score(i)
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }
    crossing = [p for p in ranks if SPACE in p.lstrip(SPACE)]
    if crossing:
        raise ValueError(f"pieces reach over a space, such as {crossing[0]!r}")
    return BoundedCache(lambda stretch: count_merged(stretch, ranks))


def count_tokens(
    docs: DataFrame, vocabulary: str = "piece_bpe_32k.model", folder: str | None = None, text: str = "text",
    limit: int = 4096,
) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    The count is that of the vocabulary's own library for plain text, without begin or end marks. NULL and empty texts
    have no tokens. Texts are counted whole, whatever their length. Repeated rows get equal counts; existing columns
    with these names are replaced.
    """

    def prepare():
        counts = stretch_counts(tokenizer_file(vocabulary, folder))

        def count(t: str) -> tuple[int, int]:
            marked = SPACE + t.replace(" ", SPACE)
            return len(t.encode("utf-8", "replace")), sum(map(counts.__getitem__, STRETCH.findall(marked))) if t else 0

        return count

    measured = per_text("n_bytes long, n_tokens long", prepare)
    out = docs.withColumn("_count", measured(F.col(text)))
    out = out.withColumns({n: F.col(f"_count.{n}") for n in ("n_bytes", "n_tokens")}).drop("_count")
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
