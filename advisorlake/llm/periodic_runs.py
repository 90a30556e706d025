"""Find stretches of a text that repeat themselves, and collapse each to one period.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p``
apart are equal), at least two periods and ``SHORTEST`` words long, that cannot
be made longer on either side.

Runs come from the text's suffixes. Sorting them gives the longest common prefix
(LCP) of each suffix and the next. Those prefixes are taken from long to short,
as Kruskal's algorithm takes edges: each one unites two classes of suffixes that
share that many words. A class keeps its positions in order. Where a union makes
two positions neighbours and their distance is at most the LCP, the words from
the first to the end of the second one's prefix have that distance as their
smallest period. The pair at the left end of a run always becomes such a pair of
neighbours, so every run is found, and found once.

Prefixes that are too short for a run are never united, and texts without a
repeated stretch of words stop after one sort. Texts are independent, so there is
no shuffle; a task holds about 200 bytes for each word of one text.

Defined results for odd input: NULL, empty and blank texts have no words and no
runs; NULL or repeated identifiers change nothing, since every row stands alone;
an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advisorlake.llm.common import materialize, small_text_batches

# Fewest words of a run.
SHORTEST = 12

RESULT = "n_words long, start array<long>, length array<long>, period array<long>, collapsed string"


def _word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers, from 1."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words), 1)}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def sorted_suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and how many words each shares with the one before it.

    Ranks by the first ``depth`` words give those by twice as many; suffixes that
    are already told apart are left alone. Where no six words in a row repeat,
    the shared words are not counted and stay 0.
    """
    n, bits = len(numbers), int(numbers.max()).bit_length()
    depth = packed = min(SHORTEST // 2, 62 // bits)
    ended = np.append(numbers, np.zeros(packed, np.int64))
    key = np.zeros(n, np.int64)
    for i in range(packed):
        key = (key << bits) | ended[i:n + i]
    order, slots = np.arange(n), np.arange(n)
    rank, levels = np.full(n + 1, -1), []
    while True:
        moved = np.argsort(key, kind="stable")
        suffixes, key = order[slots][moved], key[moved]
        order[slots] = suffixes
        first = np.append(True, key[1:] != key[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(first, slots, 0))
        slots = slots[~(first & np.append(first[1:], True))]
        if not len(slots):
            break
        levels.append((depth, rank.copy()))
        still = order[slots]
        key = rank[still] * (n + 1) + rank[np.minimum(still + depth, n)] + 1
        depth *= 2
    shared = np.zeros(n, np.int64)
    if levels:
        a, b = order[:-1].copy(), order[1:].copy()
        for depth, ranks in reversed(levels):
            step = np.where(ranks[a] == ranks[b], depth, 0)
            a, b = a + step, b + step
        for _ in range(packed - 1):
            step = ended[a] == ended[b]
            a, b = a + step, b + step
        shared[1:] = b - order[1:]
    return order, shared


def _close_neighbours(order: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(position, distance, shared words)`` of positions that a union makes neighbours, no further apart than they share."""
    edges = np.flatnonzero(shared >= SHORTEST // 2)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    positions = order.tolist()
    parent: dict[int, int] = {}
    classes: dict[int, list[int]] = {}

    def root(slot: int) -> int:
        while (above := parent.get(slot, slot)) != slot:
            parent[slot] = slot = parent.get(above, above)
        return slot

    for slot, common in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        a, b = root(slot - 1), root(slot)
        large, small = classes.pop(a, None) or [positions[a]], classes.pop(b, None) or [positions[b]]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        gaps = [bisect(large, position) for position in small]
        for i, (position, gap) in enumerate(zip(small, gaps, strict=True)):
            if gap and (not i or gaps[i - 1] != gap) and position - large[gap - 1] <= common:
                yield large[gap - 1], position - large[gap - 1], common
            if gap < len(large) and (i + 1 == len(gaps) or gaps[i + 1] != gap) and large[gap] - position <= common:
                yield position, large[gap] - position, common
        for i, position in enumerate(small):
            large.insert(gaps[i] + i, position)
        classes[a] = large


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period."""
    if len(words) < SHORTEST:
        return []
    numbers = _word_numbers(words)
    order, shared = sorted_suffixes(numbers)
    return sorted((start, period + common, period) for start, period, common in _close_neighbours(order, shared)
                  if period + common >= SHORTEST and not (start and numbers[start - 1] == numbers[start - 1 + period]))


def collapse(text: str | None) -> tuple[int, list[int], list[int], list[int], str]:
    """Number of words, the runs, and the text with the first period of each run only."""
    words = (text or "").encode().split()
    runs = runs_of(words)
    kept = words
    if runs:
        edge = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edge[start + period] += 1
            edge[start + length] -= 1
        kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    start, length, period = map(list, zip(*runs, strict=True)) if runs else ([], [], [])
    return len(words), start, length, period, b" ".join(kept).decode()


def _collapsed(text: Column) -> Column:
    @F.pandas_udf(RESULT)
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([collapse(t) for t in texts], columns=["n_words", "start", "length", "period", "collapsed"])

    return each(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text of every document.

    ``runs`` holds structs of ``start`` (word number from 0), ``length`` and
    ``period``, by start and period. The collapsed text joins its words by one space.
    """
    return docs.select("doc_id", _collapsed(F.col("text")).alias("found")).select(
        "doc_id", "found.n_words", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), "found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text, per document.

    The longest run is the one with the smallest start, then period, among
    equals. ``exponent_milli`` says how many thousandths of its period it lasts.
    """
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    digests = collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    with small_text_batches(docs.sparkSession):
        digests = materialize(digests, "run-digests")
    return digests.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
