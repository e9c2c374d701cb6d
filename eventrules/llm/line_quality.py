"""Line-first text cleaning: judge every line, drop those that fail, then reject texts that lost too much.

A line fails as
  * punctuation: many of its words end in runs of symbols, such as ``text%%%`` or ``SALE!!``;
  * navigation: separators such as ``|`` stand between its words like between menu entries;
  * boilerplate: a licence or site notice, a repeat of an earlier line, or few different words said again and again.

A line can be a whole text. So it loses only the sentences with a notice, and a long one only the stretches that repeat few
words.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrules.llm.texts import SPACES, per_text

SYMBOLS = "#*$%&|<>"
NOISY_END = re.compile(r"[!?#*$%&<>=~^+@]{2,}$")
SEPARATORS = {"|", "»", "«", "›", "•", "·", ">", "/", "::", "→"}
#: Wording of notices that sites and projects put around their texts.
NOTICE = re.compile(
    r"all rights reserved|licensed under|under the [\w. -]{1,40} licen[sc]e|creative commons|privacy policy"
    r"|terms of (?:use|service)|accept (?:all )?cookies|use of cookies|enable javascript|subscribe to our newsletter",
    re.IGNORECASE,
)
SENTENCE_END = re.compile(r"[.!?]+\s+")
WORD = re.compile(f"[^{SPACES}]+")
#: Characters on either side of a notice that go with it in a line without sentence ends.
REACH = 300
#: Least words of a stretch. The share of different words falls with length, so longer lines are judged in stretches.
STRETCH = 1000
WINDOW = 8
#: Odd multipliers, one for each place in a window of words.
PLACES = np.random.default_rng(8).integers(1, 2**62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "removed_words long, clean_text string"
)


@dataclass(frozen=True)
class Limits:
    """Thresholds: shares of a line's words, and of a text's words for ``lost``."""

    noisy: float = 0.3
    separators: float = 0.2
    distinct: float = 0.25
    lost: float = 0.3
    few_words: int = 20
    repeated_percent: int = 30


def repeated_words(words: list[str]) -> int:
    """How many words lie in windows of eight words that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for i, place in enumerate(PLACES):
        windows += (hashes[i : i + n] ^ (hashes[i : i + n] >> np.uint64(29))) * place
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    steps[starts] += 1
    steps[starts + WINDOW] -= 1
    return int((np.cumsum(steps) > 0).sum())


def split_words(text: str) -> list[str]:
    # Python's own white space is wider than the separators of words
    return [w.decode() for w in text.encode("utf-8", "replace").split()]


def without_notices(line: str) -> str:
    """The line without the sentences that hold a notice.

    A line without any sentence end isn't one long sentence; it loses the words around the notice.
    """
    bounds = [0, *(m.end() for m in SENTENCE_END.finditer(line)), len(line)]
    kept, done = [], 0
    for notice in NOTICE.finditer(line):
        first, last = notice.span()
        if last <= done:
            continue
        if len(bounds) > 2 or len(line) <= REACH:
            start, end = bounds[bisect_right(bounds, first) - 1], bounds[bisect_left(bounds, last)]
        else:
            start = line.rfind(" ", 0, max(0, first - REACH)) + 1
            end = line.find(" ", min(len(line), last + REACH)) + 1 or len(line)
        kept.append(line[done : max(done, start)])
        done = end
    return "".join(kept) + line[done:]


def stretches(line: str, n: int) -> list[str]:
    """A line of ``n`` words in equal stretches of at least ``STRETCH`` words, which cover all of it."""
    parts = max(1, n // STRETCH)
    if parts == 1:
        return [line]
    starts = [m.start() for m in WORD.finditer(line)]
    cuts = [0, *(starts[i * n // parts] for i in range(1, parts)), len(line)]
    return [line[a:b] for a, b in zip(cuts, cuts[1:])]


def clean_line(words: list[str], line: str, limits: Limits) -> str:
    """What stays of a line: all, nothing, or a long line's good parts."""

    def few_different(words: list[str]) -> bool:
        return len(words) >= 10 and len(set(words)) <= limits.distinct * len(words)

    n = len(words)
    if sum(map(bool, map(NOISY_END.search, words))) >= limits.noisy * n or (
        n > 2 and sum(w in SEPARATORS for w in words) >= limits.separators * n
    ):
        return ""
    if NOTICE.search(line):
        line = without_notices(line)
        words = split_words(line)
    if not few_different(words):
        if len(words) < 2 * STRETCH:
            return line
    elif 2 * repeated_words(words) > len(words):  # the same passage again and again, however long it is
        return ""
    parts = stretches(line, len(words))
    return "".join(part for part in parts if not few_different(split_words(part)))


def judge_text(text: str, limits: Limits) -> tuple:
    lines, seen, kept = text.split("\n"), set(), []
    words: list[str] = []
    repeats = removed = 0
    for line in lines:
        own = split_words(line)
        words += own
        if not own:
            kept.append(line)
            continue
        repeat = line in seen
        seen.add(line)
        repeats += repeat
        rest = "" if repeat else clean_line(own, line, limits)
        if rest != line:
            left = len(split_words(rest))
            removed += len(own) - left
            if not left:
                continue
        kept.append(rest)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        repeats,
        repeated_words(words),
        removed,
        "\n".join(kept),
    )


def clean_lines(docs: DataFrame, text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """``docs`` with the text's figures, ``clean_text``, ``base_failed`` and ``kept``.

    ``base_failed`` marks very short texts and those that mostly repeat themselves. ``kept`` is false for them and for
    texts of which the failed lines held more than ``limits.lost`` of the words. NULL and empty texts have no words
    and are rejected. Repeated rows are judged alike; existing columns with these names are replaced.
    """
    judge = per_text(SCHEMA, lambda: lambda t: judge_text(t, limits))
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    out = docs.withColumn("_lines", judge(F.col(text)))
    out = out.withColumns({n: F.col(f"_lines.{n}") for n in names}).drop("_lines")
    short = F.col("n_words") < limits.few_words
    out = out.withColumn("base_failed", short | (100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words")))
    lost = F.col("removed_words") > limits.lost * F.col("n_words")
    return out.withColumn("kept", ~F.col("base_failed") & ~lost)
