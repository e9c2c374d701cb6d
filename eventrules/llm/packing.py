"""Packing of tokenised documents into training sequences of several lengths.

Each document goes to the shortest context tier that holds it; what is longer than the longest tier is cut into full
windows first. Every tier is packed by itself, from the longest down: a window starts with the tier's longest document,
and its gap is filled with the largest documents of shorter tiers that fit. Only the last gap of a window is closed by
cutting a document. So windows are full, and no padding is needed. Windows of one tier form step groups with equal
numbers of tokens.

Documents are packed within the tasks that read them, a block at a time, so nothing is shuffled. A task's last
documents, which fill no window, become sequences whose lengths are descending powers of two.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventrules.llm.texts import BoundedCache, tokenizer_file

TIERS = (512, 1024, 2048, 4096)
#: One part of a document: length, serial number of the document, start.
Piece = tuple[int, int, int]


class Packer:
    """Fills windows from waiting pieces; ``pools`` has them by tier, in order of length."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.pools: dict[int, list[Piece]] = {t: [] for t in tiers}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Routes a piece; parts that fill the longest window alone are given back at once."""
        length, doc, start = piece
        longest = self.tiers[-1]
        while length >= longest:
            yield [(longest, doc, start)]
            length, start = length - longest, start + longest
        if length:
            insort(self.pools[next(t for t in self.tiers if length <= t)], (length, doc, start))

    def fitting(self, gap: int, tier: int) -> Piece | None:
        """Takes the largest waiting piece of this or a shorter tier that fits into the gap."""
        for t in reversed([t for t in self.tiers if t <= tier]):
            at = bisect_right(self.pools[t], (gap, float("inf"), 0))
            if at:
                return self.pools[t].pop(at - 1)
        return None

    def cut(self, gap: int) -> Piece | None:
        """Takes ``gap`` tokens from the longest waiting piece; the rest of it waits on."""
        pool = next((p for t in reversed(self.tiers) if (p := self.pools[t])), None)
        if not pool:
            return None
        length, doc, start = pool.pop()
        list(self.add((length - gap, doc, start + gap)))
        return gap, doc, start

    def windows(self) -> Iterator[list[Piece]]:
        """All windows that the waiting pieces fill; the rest waits for more documents."""
        for tier in reversed(self.tiers):
            while self.pools[tier]:
                window = [self.pools[tier].pop()]
                gap = tier - window[0][0]
                while gap:
                    piece = self.fitting(gap, tier) or self.cut(gap)
                    if piece is None:
                        break
                    window.append(piece)
                    gap -= piece[0]
                if gap:
                    for piece in window:
                        list(self.add(piece))
                    return
                yield window

    def rest(self) -> Iterator[list[Piece]]:
        """The last pieces in sequences of descending powers of two."""
        waiting = sorted((p for pool in self.pools.values() for p in pool), reverse=True)
        total = sum(length for length, _, _ in waiting)
        while total:
            size = gap = 1 << (total.bit_length() - 1)
            window = []
            while gap:
                length, doc, start = waiting.pop(0)
                taken = min(length, gap)
                window.append((taken, doc, start))
                if length > taken:
                    waiting.insert(0, (length - taken, doc, start + taken))
                gap -= taken
            total -= size
            yield window


#: Printable ASCII without "<", which may begin a special token, and Latin letters with accents. Composing characters
#: leaves such words as they are, and each letter has one small letter.
PLAIN = re.compile("[!-;=-~À-ÖØ-öø-įĲ-ž]+")
#: The vocabulary's own way to split a word, for plain words in small letters.
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ž]+|[0-9]|[^a-zß-öø-ž0-9]+")
#: The vocabulary writes the bytes of a piece as characters: these bytes as themselves, the others from 256 on.
SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
HIDDEN = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - SHOWN))}


@lru_cache(maxsize=1)
def word_ids(path: str) -> BoundedCache:
    """Ids of a word as bytes. The vocabulary drops white space before it merges, so words are encoded alone.

    Plain words are split here, and only pieces that weren't seen before are merged; others take all of the tokenizer's
    steps.
    """
    tokenizer = Tokenizer.from_file(path)
    merge = tokenizer.model.tokenize

    def piece_ids(piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(HIDDEN)
        return np.array([token.id for token in merge(piece)], "<u4").tobytes()

    pieces = BoundedCache(piece_ids)

    def ids(word: bytes) -> bytes:
        text = word.decode()
        if (text.isascii() and text.isprintable() and "<" not in text) or PLAIN.fullmatch(text):
            return b"".join(map(pieces.__getitem__, PIECES.findall(text.lower())))
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return BoundedCache(ids, limit=800_000)


def pack(
    docs: DataFrame, vocabulary: str = "word_bpe_49k.json", folder: str | None = None, doc_id: str = "doc_id",
    text: str = "text", end_id: int = 2, tiers: tuple[int, ...] = TIERS, step_windows: int = 64,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """One row for each piece of a document, with its token ids.

    A document is its text's ids and ``end_id``; NULL and empty texts have that one only. Columns: the document's id,
    ``start`` (tokens before the piece), ``length``, ``ids`` (unsigned little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence), ``sequence_length`` and ``step_group``, which holds
    ``step_windows`` times the longest tier in tokens. Other columns are left out. Rows that repeat, or lack an id, are
    packed each for itself. Ids of sequences and groups follow the input's partitions, so a task that runs again gives
    the same ones as long as the input is read in the same order, as from files.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = (
        f"`{doc_id}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
        "sequence_length long, step_group long"
    )
    names = [doc_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_group"]

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_file(vocabulary, folder))
        packer = Packer(tiers)
        base = TaskContext.get().partitionId() << 32
        waiting: dict[int, list] = {}  # by serial number: the id, its tokens, how many of them aren't packed
        groups: dict[int, tuple[int, int]] = {}  # by length: the open step group, its tokens
        serial = sequence = n_groups = held = 0
        kind = None

        def rows(windows) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, n_groups
            out: list[list] = [[] for _ in names]
            for window in windows:
                size, offset = sum(p[0] for p in window), 0
                group, filled = groups.get(size, (None, 0))
                if group is None:
                    group, n_groups = base + n_groups, n_groups + 1
                full = filled + size >= step_windows * tiers[-1]
                groups[size] = (None, 0) if full else (group, filled + size)
                for length, doc, start in window:
                    entry = waiting[doc]
                    ids = entry[1][4 * start : 4 * (start + length)]
                    row = (entry[0], start, length, ids, len(entry[1]) // 4, base + sequence, offset, size, group)
                    for column, value in zip(out, row):
                        column.append(value)
                    offset += length
                    entry[2] -= length
                    if not entry[2]:
                        del waiting[doc]
                sequence += 1
            if out[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], kind), *(pa.array(c) for c in out[1:])], names=names
                )

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, value in zip(batch.column(0), batch.column(1)):
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                ids = b"".join(map(known.__getitem__, words)) + np.uint32(end_id).tobytes()
                waiting[serial] = [key.as_py(), ids, len(ids) // 4]
                held += len(ids) // 4
                yield from rows(list(packer.add((len(ids) // 4, serial, 0))))
                serial += 1
                if held >= block_tokens:
                    yield from rows(packer.windows())
                    held = 0
        yield from rows(packer.windows())
        yield from rows(packer.rest())

    return docs.select(doc_id, text).mapInArrow(pack_task, schema)
